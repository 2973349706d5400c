"""Jobs for initial table loads and layout migrations."""
