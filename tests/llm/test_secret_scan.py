"""Tests for secret detection and redaction. All credentials in this file are fake."""

import base64
import json
import random
import re
from textwrap import indent

import pytest
from pyspark.sql import functions as F

from tarnworks.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    redact_secrets,
    find_sensitive_literals,
)
from tests.llm.texts import EDGE_CASE_TEXTS, evaluate_column, make_prose

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef" * 2
# Fake credentials: the PEM body is random bytes, not a key, and the passphrase is arbitrary words.
PEM_BODY = base64.encodebytes(random.Random(2).randbytes(300)).decode()
PEM = f"-----BEGIN PRIVATE KEY-----\n{PEM_BODY}-----END PRIVATE KEY-----"
PASSPHRASE = "maple orbit velvet canyon thimble"

POSITIVE_CASES = {
    "python": ('db_pass: str = "hunter two!"', [("literal", "hunter two!")]),
    "json": (
        '{"user": "ann", "clientSecret": "p@ss:w0rd"}',
        [("literal", "p@ss:w0rd")],
    ),
    "yaml": (
        "db:\n  passphrase: c0rrect#horse  # old\n  port: 543210",
        [("literal", "c0rrect#horse")],
    ),
    "shell": ("export SIGNING_KEY=Zm9v!YmFy;", [("literal", "Zm9v!YmFy")]),
    "go": ("authToken := `t0k3n$value`", [("literal", "t0k3n$value")]),
    "php": ("$config['db.pwd'] = 'x9!kQ2#z';", [("literal", "x9!kQ2#z")]),
    "xml": ("<db><password>x9!kQ2#z</password></db>", [("literal", "x9!kQ2#z")]),
    "address": (
        "https://host/x?user=ann&pwd=Zm9vYmFy==&page=2",
        [("literal", "Zm9vYmFy==")],
    ),
    "argument": (
        'connect(host="db.local", password="x9!kQ2#z")',
        [("literal", "x9!kQ2#z")],
    ),
    "several lines": ('private_key = """AB12\nCD34"""', [("literal", "AB12\nCD34")]),
    "single quotes thrice": (
        "signing_key = '''AB12\nCD34'''",
        [("literal", "AB12\nCD34")],
    ),
    "attributes": (
        '<add key="DbPassword" value="x9!kQ2#z"/>',
        [("literal", "x9!kQ2#z")],
    ),
    "named entry": ("- name: DB_PASS\n  value: x9!kQ2#z\n", [("literal", "x9!kQ2#z")]),
    "first argument": ("define('AUTH_KEY', 'x9!kQ2#z');", [("literal", "x9!kQ2#z")]),
    "setter": ('String p = "x9!kQ2#z"; db.setPassword(p);', [("flow", "x9!kQ2#z")]),
    "macro": ('#define WIFI_PASS "x9!kQ2#z"', [("literal", "x9!kQ2#z")]),
    "dockerfile": ("FROM base\nENV API_TOKEN x9!kQ2#z\n", [("literal", "x9!kQ2#z")]),
    "escaped quote": (r'secret = "ab\"cd12"', [("literal", r"ab\"cd12")]),
    "chain": ('a = "x9!kQ2#z"\nb = a\nself.password = b', [("flow", "x9!kQ2#z")]),
    "joined": (
        'a = "k3J"; b = a + "x9Q"; db_pass = b',
        [("flow", "k3J"), ("flow", "x9Q")],
    ),
    "appended": (
        'token = "k3J"\ntoken += "x9Q7"',
        [("flow", "k3J"), ("literal", "x9Q7")],
    ),
    "interpolated": (
        'A=k3Jx9Q7\nAPI_KEY="${A}-eu"',
        [("flow", "k3Jx9Q7"), ("literal", "-eu")],
    ),
    "reassigned": (
        'a = "first-one"\na = "second-1"\nsecret = a',
        [("flow", "second-1")],
    ),
    "colon": ("DB_PASS=p@ss:w0rd", [("literal", "p@ss:w0rd")]),
    "address as value": (
        "DSN=postgres://ann:x9kQ2z@host/db",
        [("literal", "postgres://ann:x9kQ2z@host/db")],
    ),
    "number first": (
        "BOT_TOKEN=123456789:AAHk3Jx9Q",
        [("literal", "123456789:AAHk3Jx9Q")],
    ),
    "ampersand": ("DB_PASS=x9kQ2z&Lm4\nPORT=1", [("literal", "x9kQ2z&Lm4")]),
    "equals sign": ("[db]\npwd = x9=kQ&2z=Lm4 ; old", [("literal", "x9=kQ&2z=Lm4")]),
    "query in a value": (
        "dsn: db://host?u=ann&p=x9kQ",
        [("literal", "db://host?u=ann&p=x9kQ")],
    ),
    "unquoted chain": ("A=p@ss:w0rd&1\nDB_PASS=$A", [("flow", "p@ss:w0rd&1")]),
    "starts like a name": (
        "postgres:\n  dsn: postgres://ann:x9kQ2z@db",
        [("literal", "postgres://ann:x9kQ2z@db")],
    ),
    "first parameter": (
        "https://host/x?pwd=p@ss:w0rd&page=2",
        [("literal", "p@ss:w0rd")],
    ),
    "escaped address": ("/x?a=1&amp;pwd=x9kQ2z&amp;b=2", [("literal", "x9kQ2z")]),
    "form": ('curl -d "pwd=x9kQ2z&page=2" host', [("literal", "x9kQ2z")]),
    "before a command": ("DB_PASS=x9kQ2z&Lm4 ./run", [("literal", "x9kQ2z&Lm4")]),
    "commands": ("export DB_PASS=p@ss:w0rd && ./run", [("literal", "p@ss:w0rd")]),
    "pem in json": (
        json.dumps({"type": "service_account", "private_key": PEM}),
        [("literal", json.dumps(PEM)[1:-1])],
    ),
    "pem in python": (f'signing_key = """{PEM}"""', [("literal", PEM)]),
    "pem under a weak name": (f'key = """{PEM}"""', [("literal", PEM)]),
    "pem in an env file": (f'PRIVATE_KEY="{PEM}"\nPORT=1', [("literal", PEM)]),
    "pem in go": (f"privateKey := `\n{PEM}\n`", [("literal", PEM)]),
    "pem in yaml": (
        f"private_key: |\n{indent(PEM, ' ' * 8)}\n",
        [("literal", indent(PEM, " " * 8).lstrip())],
    ),
    "five words": (f'passphrase = "{PASSPHRASE}"', [("literal", PASSPHRASE)]),
    "five short words": (
        'WIFI_PASS="red fox ate my hat"',
        [("literal", "red fox ate my hat")],
    ),
    "own words": (
        'passphrase = "my dog has five legs"',
        [("literal", "my dog has five legs")],
    ),
    "few spaces": ('auth = "x9! kQ2 #zL m4"', [("literal", "x9! kQ2 #zL m4")]),
}
NEGATIVE_CASES = [
    'greeting = "x9!kQ2#z"',
    'password_file = "/etc/app/pw.txt"',
    'password = "${DB_PASSWORD}"\ntoken = "<your token>"\nsecret = "********"',
    'password = os.environ["DB_PASSWORD"]',
    "password = args.db_password",
    'a = "x9!kQ2#z"\na = ask()\npassword = a',
    'if password == "x9!kQ2#z":',
    "The secret: nobody knows what it is.",
    'compass = "north-north-west"',
    'pwd = "abc"',
    '<add key="Greeting" value="x9!kQ2#z"/>',
    'columns = ("password", "created_at")',
    "db.setPassword(prompt.read())",
    "if token := args.token:",
    'key = "the name under which a row is stored"',
    'auth = "ask the front desk for a visitor badge"',
    'secret = "no no no no no no"',
    'api_key = "your API key goes in this place"',
    "The secret: 12:30:45 is when it starts.",
]


@pytest.mark.parametrize("name", POSITIVE_CASES)
def test_detects_literals_assigned_to_sensitive_names(name):
    text, expected = POSITIVE_CASES[name]
    spans = sorted(find_sensitive_literals(text), key=lambda span: span.start)
    assert [(span.kind, text[span.start : span.end]) for span in spans] == expected
    assert all(0.5 <= span.score <= 1 for span in spans)


@pytest.mark.parametrize("text", NEGATIVE_CASES)
def test_ignores_non_secret_assignments(text):
    assert not list(find_sensitive_literals(text))


def test_exponentially_growing_value_is_not_expanded():
    text = 'a = "x9!kQ2#z"\n' + "a = a + a\n" * 3000 + "password = a"
    assert [(span.start, span.end) for span in find_sensitive_literals(text)] == [
        (5, 13)
    ]


@pytest.mark.parametrize(
    "part",
    [
        "a=",
        "a=1=",
        "a:",
        "-",
        '"""',
        'a="',
        "a.",
        "<a>",
        "a='b'+",
        " ",
        "set_",
        "key=",
        "put('a',",
    ],
)
def test_long_repetitive_texts_take_linear_time(part):
    assert not list(find_sensitive_literals("x=" + part * 100_000 + ","))


@pytest.mark.parametrize("part", ["a=", "a:", "a=1&", "?a=", "a=my_"])
def test_long_assignment_chain_is_parsed_as_single_value(part):
    text = "pwd=" + part * 100_000 + "x9kQ2z"
    assert [(span.start, span.end) for span in find_sensitive_literals(text)] == [
        (4, len(text))
    ]


def test_long_chain_of_sensitive_names_takes_linear_time():
    assert not list(find_sensitive_literals("key=" * 20_000 + "0" * 2_000_000))


def test_unterminated_pem_blocks_take_linear_time():
    assert not list(
        find_sensitive_literals("key: |\n-----BEGIN PRIVATE KEY-----\nAB12\n" * 50_000)
    )


def test_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(4)
    fragments = [
        "password",
        "API_key",
        "apikey",
        "Token",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
    ]
    fragments += [
        "é",
        "😀",
        "abc",
        "abc123",
        "AKIA",
        ACCESS,
        ACCESS[:-1],
        HEX,
        HEX[:23],
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS, f"{make_prose(200_000, 1)} secret={HEX}"]
    reference_patterns = {
        "assign": r"""(?ai)(?:password|passwd|secret|token|api_?key)"""
        r"""["']? *[:=] *["']?([\w+/.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    for text, spans in zip(
        texts, evaluate_column(spark, texts, find_secrets("text")), strict=True
    ):
        expected = [
            (kind, *match.span(1))
            for (kind, pattern), min_length in zip(
                reference_patterns.items(), (6, 20, 24)
            )
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        ]
        actual = [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in SECRET_PATTERNS
        ]
        assert actual == sorted(expected, key=lambda span: span[1])


def test_redaction_masks_overlapping_secrets_once(spark):
    cases = {
        f'é token = "{HEX}" and {ACCESS}': 'é token = "***" and ***',
        f"{HEX}\na = 'x9!kQ2#z'\npwd = a": "***\na = '***'\npwd = a",
        'password = "abcdef!gh"': 'password = "***"',
        "BOT_TOKEN=123456789:AAHk3Jx9Q\nDB_PASS=x9kQ2z&Lm4": "BOT_TOKEN=***\nDB_PASS=***",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert evaluate_column(spark, cases, redact_secrets(F.col("text"), "***")) == list(
        cases.values()
    )
    assert evaluate_column(spark, [], redact_secrets(F.col("text"))) == []
