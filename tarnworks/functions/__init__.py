"""Column expressions: time keys, hashes, string bounds and null-safe arithmetic."""
