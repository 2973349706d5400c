"""Detect credentials in prose, source code and configuration files.

Three regex patterns cover the simple cases. A lexer also finds literals assigned to a sensitive
name, even indirectly: in ``a = "k3J"; b = a + "x9Q"; db_pass = b`` both literals are secrets.

Each text is scanned in full and independently, with no shuffle. Null or empty text has no secrets.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.llm.tasks import map_column, sanitize_text

# Simple cases: a pattern whose first group captures the secret, and that group's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# A "literal" is assigned directly to a sensitive name; a "flow" reaches it through other variables.
SECRET_KINDS = (*SECRET_PATTERNS, "literal", "flow")
MIN_SCORE, MIN_LENGTH = 0.5, 6
# A value is treated as prose if its spaces exceed both this fraction and this count.
PROSE_SPACE_SHARE, FEW_SPACES = 0.1, 3
# Score multiplier for prose. High enough to flag a high-entropy passphrase with a sensitive name.
PROSE_WEIGHT = 0.6

# How strongly a name suggests a credential, based on its trailing words.
SENSITIVE_NAME_SCORES = {
    r"pass(word|wd|phrase)s?|secrets?|credentials?": 1.0,
    r"(api|private|secret|access|signing|encryption|master|license|auth)_?key": 1.0,
    r"token|authorization|bearer|(^|_)(pass|pwd)": 0.9,
    r"connection_?string|(^|_)(auth|dsn|salt)": 0.7,
    r"(^|_)key": 0.55,
}
# Suffixes that may follow those words in a name that still holds the credential itself.
NAME_SUFFIX_PATTERN = (
    r"(_?\d+|_(value|string|str|hex|b64|base64|prod|dev|test|old|new))*$"
)
# Placeholder values that are not real credentials.
PLACEHOLDER_RE = re.compile(
    r"\$\{.*\}|\$[A-Z_]+|\{.*\}|<.*>|%\(?\w+[%)]s?|(.)\1*"
    r"|(?i:change_?me|example|redacted|undefined|required|string|(your|my)[-_].*"
    r"|(your|my) (?=.*\b(pass(word|phrase)?|pwd|secret|credential|token|key|here)s?\b).*)"
)

NAME_PATTERN = r"\$?[A-Za-z_][\w.-]*"
STRING_LITERAL_PATTERN = (
    r'''"""[\s\S]*?"""|"(?:[^"\\\n]|\\.)*"|`[^`\n]*`'''
    r"""|'''[\s\S]*?'''|'(?:[^'\\\n]|\\.)*'"""
)
# Supported assignment syntaxes. Each pattern captures the name as its only group.
ASSIGNMENT_TARGET_PATTERNS = (
    # An adjacent name and value, as XML attributes or YAML or JSON fields.
    rf"""\b(?:name|key)["']? ?[:=] ?["']?({NAME_PATTERN})["']?,?\s+["']?value["']? ?[:=][ \t]*""",
    # A call that sets a value or default for its first argument, and a setter.
    rf"""(?:define|put|set|[Ee]nv|default|Property|Header)\(["']({NAME_PATTERN})["'],\s*""",
    r"\b(?:set|with)(?:_|(?=[A-Z]))(\w+)\(\s*",
    # A C preprocessor or Dockerfile directive.
    rf"(?m:^)(?:#define|ENV)[ \t]+({NAME_PATTERN})[ \t]+",
    # A name, optionally quoted, indexed or type-annotated, followed by an assignment operator.
    rf"""(?<![\w.$-])-*({NAME_PATTERN})["']?\]?(?:[ \t]*:[ \t]*&?\w+[ \t]+(?==))?[ \t]*"""
    r"(?::=|=>|\+=|=(?!=)|:(?![:/]))[ \t]*(?:\(\s*)?",
    # An opening XML tag.
    rf"<({NAME_PATTERN})>",
)
ASSIGNMENT_TARGET_RE = re.compile("|".join(ASSIGNMENT_TARGET_PATTERNS))
# Every assignment target contains one of these markers, so the lexer can skip texts without any.
ASSIGNMENT_MARKER_PATTERN = r"[:=>(]|#define|ENV"
OPERAND_RE = re.compile(
    rf"[rbfu]{{0,2}}(?P<string>{STRING_LITERAL_PATTERN})|\$\{{(?P<braced>{NAME_PATTERN})\}}|(?P<name>{NAME_PATTERN})"
)
CONCAT_OPERATOR_RE = re.compile(r"""\s*(?:\+|\|\|)\s*|[ \t]+\.[ \t]+|[ \t]*(?=["'$])""")
# A PEM block is self-delimiting, so it may span lines in any quotes, as a YAML block, or unquoted.
PEM_BLOCK_RE = re.compile(
    r"""(?:["'`]|[|>][+-]?)?\s*"""
    r"(-----BEGIN [A-Z0-9 ]+-----[^-]*(?:-(?!----)[^-]*)*-----END [A-Z0-9 ]+-----)"
)
# Unquoted text. The "closed" group matches if it ends its line, statement or element.
UNQUOTED_VALUE_RE = re.compile(
    r"""[^\s"'`,;<>()\[\]{}]*(?=(?P<closed>[ \t]*(?:[\r\n;<&]|\Z)|[ \t]+(?:#|--))?)"""
)
# The position where a URL parameter name starts.
QUERY_PARAM_START_RE = re.compile(r"(?<=\?)|(?<=[^&\s]&)|(?<=&amp;)|(?<=[\w/]#)")
# Text up to an ampersand. The "parameter" group matches if another parameter follows.
QUERY_PARAM_VALUE_RE = re.compile(r"[^&]*(?=(?P<parameter>&(?:amp;)?[\w.%-]+=)?)")
# Only a value without an embedded assignment operator can be a reference or a placeholder.
VALUE_SEGMENT_RE = re.compile(r"[^:=]*[:=]*")
# Values with the same end offset share cached character counts in blocks of this length.
COUNT_BLOCK_SIZE = 256
INTERPOLATION_RE = re.compile(rf"\$?\{{({NAME_PATTERN})\}}|\$([A-Za-z_]\w*)")

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"


class Span(NamedTuple):
    """The location of a secret, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(eq=False)
class Constant:
    """A literal or a concatenation of constants, with lazily computed character counts."""

    count: Callable[[], Counter]
    span: tuple[int, int] | None = None
    parts: tuple["Constant", ...] = ()

    @cached_property
    def characters(self) -> Counter:
        """The number of occurrences of each character in the value."""
        return self.count()


class UnquotedValueScanner:
    """Scanner for the unquoted values in a text. Values must be requested from left to right.

    In a chain like ``a=b=c:d``, each value contains all later ones. Their shared end offset and
    character counts are cached, so the chain is scanned in linear time.
    """

    def __init__(self, text: str):
        self._text = text
        self._stretches: dict[re.Pattern, re.Match] = {}
        self._tails: dict[int, list[Counter]] = {}

    def after(self, target: re.Match) -> Constant | None:
        """Return the target's value, or None if it is prose, a placeholder or a reference."""
        if pem_match := PEM_BLOCK_RE.match(self._text, target.end()):
            return _parse_literal(self._text, *pem_match.span(1))
        start, end = target.end(), self._end(target)
        if not VALUE_SEGMENT_RE.fullmatch(self._text, start, end):
            return Constant(partial(self._count, start, end), (start, end))
        is_reference = _is_reference(self._text[start:end].removesuffix(":"))
        return None if is_reference else _parse_literal(self._text, start, end)

    def _end(self, target: re.Match) -> int:
        """Return the end of a value's line, statement, element or parameter (its start if prose)."""
        start = target.end()
        value_match = self._stretch(UNQUOTED_VALUE_RE, start)
        param_match = self._stretch(QUERY_PARAM_VALUE_RE, start)
        is_terminated = value_match.start("closed") >= 0
        if param_match.end() >= value_match.end():
            return value_match.end() if is_terminated else start
        in_query = target[0].endswith("=") and QUERY_PARAM_START_RE.match(
            self._text, target.start()
        )
        in_form = not is_terminated and param_match.start("parameter") >= 0
        return param_match.end() if in_query or in_form else value_match.end()

    def _stretch(self, pattern: re.Pattern, start: int) -> re.Match:
        if pattern not in self._stretches or self._stretches[pattern].end() < start:
            self._stretches[pattern] = pattern.match(self._text, start)
        return self._stretches[pattern]

    def _count(self, start: int, end: int) -> Counter:
        suffix_counts = self._tails.setdefault(end, [Counter()])
        num_blocks = (end - start) // COUNT_BLOCK_SIZE
        while len(suffix_counts) <= num_blocks:
            block_start = end - len(suffix_counts) * COUNT_BLOCK_SIZE
            suffix_counts.append(
                suffix_counts[-1]
                + Counter(self._text[block_start : block_start + COUNT_BLOCK_SIZE])
            )
        return suffix_counts[num_blocks] + Counter(
            self._text[start : end - num_blocks * COUNT_BLOCK_SIZE]
        )


def find_secrets(
    text: Column | str, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> Column:
    """Return secrets as (kind, start, end, score), sorted by start, then in `SECRET_KINDS` order.

    Pattern matches score 1. A literal with the same span as a pattern match is not reported again.
    With ``whole_matches``, an 'assign' span starts at its keyword instead of its value.
    """
    find_batch = partial(
        _find_secrets_batch, min_score=min_score, whole_matches=whole_matches
    )
    return map_column(find_batch, [sanitize_text(text)], SPANS_SCHEMA)


def redact_secrets(
    text: Column, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> Column:
    """Replace each secret, or run of overlapping secrets, with ``mask``. Nulls are preserved."""
    redact_batch = partial(_redact_secrets_batch, mask=mask, min_score=min_score)
    return F.coalesce(map_column(redact_batch, [sanitize_text(text)], "string"), text)


def find_sensitive_literals(text: str, min_score: float = MIN_SCORE) -> Iterator[Span]:
    """Trace assignments in order and yield the spans of literals that flow into a sensitive name."""
    constants: dict[str, Constant | None] = {}
    reported: dict[int, Constant] = {}
    unquoted_scanner = UnquotedValueScanner(text)
    for target in ASSIGNMENT_TARGET_RE.finditer(text):
        name = _normalise_name(target[target.lastindex])
        parts = _parse_assigned_value(
            text, target.end(), constants, unquoted_scanner.after(target)
        )
        if "+=" in target[0] and constants.get(name):
            parts.insert(0, constants[name])
        constants[name] = value = _concat_constants(parts) if parts else None
        if not value or (name_score := _name_score(name)) < min_score:
            continue
        if (score := name_score * _value_score(value)) < min_score:
            continue
        while parts:
            if id(part := parts.pop()) not in reported:
                reported[id(part)] = part
                parts += part.parts
                if part.span:
                    kind = "literal" if part.span[0] >= target.end() else "flow"
                    yield Span(kind, *part.span, score)


def _parse_assigned_value(
    text: str, start: int, constants: dict, unquoted: Constant | None
) -> list[Constant]:
    """Parse the literals and known variables that are concatenated into the value at ``start``.

    ``unquoted`` is the same position parsed as an unquoted value. It is included if there are no
    other parts or it extends past the parsed operands.
    """
    parts, pos, end = [], start, start
    while operand := OPERAND_RE.match(text, pos):
        end = operand.end()
        if operand["string"]:
            quote_len = 3 if operand["string"].startswith(('"""', "'''")) else 1
            content_span = (
                operand.start("string") + quote_len,
                operand.end() - quote_len,
            )
            parts += _parse_template(text, *content_span, constants)
        elif (
            name := _normalise_name(operand["name"] or operand["braced"])
        ) in constants:
            parts.append(constants[name])
        if not (concat_match := CONCAT_OPERATOR_RE.match(text, operand.end())):
            break
        pos = concat_match.end()
    if unquoted and (not parts or unquoted.span[1] > end):
        parts.append(unquoted)
    return [part for part in parts if part]


def _parse_template(
    text: str, start: int, end: int, constants: dict
) -> Iterator[Constant | None]:
    """Yield a string's literal segments and the known constants that it interpolates."""
    for field in INTERPOLATION_RE.finditer(text, start, end):
        if constant := constants.get(_normalise_name(field[1] or field[2])):
            yield from (_parse_literal(text, start, field.start()), constant)
            start = field.end()
    yield _parse_literal(text, start, end)


def _parse_literal(text: str, start: int, end: int) -> Constant | None:
    value = text[start:end]
    is_empty_or_placeholder = not value or (
        len(value) > 2 and PLACEHOLDER_RE.fullmatch(value)
    )
    return (
        None
        if is_empty_or_placeholder
        else Constant(partial(Counter, value), (start, end))
    )


def _concat_constants(parts: list[Constant]) -> Constant:
    if len(parts) == 1:
        return parts[0]
    char_counts = sum((part.characters for part in parts), Counter())
    return Constant(lambda: char_counts, parts=tuple(parts))


def _normalise_name(name: str) -> str:
    return name.removeprefix("$").removeprefix("self.").removeprefix("this.")


def _is_reference(value: str) -> bool:
    """Return whether an unquoted value looks like a variable reference, e.g. ``args.password``."""
    return bool(re.fullmatch(r"[A-Za-z]*([._]+[A-Za-z]+)+", value)) or (
        value.isalpha() and _name_score(value) > 0
    )


@lru_cache(maxsize=4096)
def _name_score(name: str) -> float:
    snake_name = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[.-]", "_", name).lower()
    matching_scores = (
        score
        for pattern, score in SENSITIVE_NAME_SCORES.items()
        if re.search(f"({pattern}){NAME_SUFFIX_PATTERN}", snake_name)
    )
    return max(matching_scores, default=0.0)


def _value_score(value: Constant) -> float:
    """Score a value from 0.5 (zero entropy) to 1 (64 bits), or 0 if too short. Down-weight prose."""
    length = value.characters.total()
    if length < MIN_LENGTH:
        return 0.0
    probabilities = [count / length for count in value.characters.values()]
    entropy_bits = -sum(p * math.log2(p) for p in probabilities if p) * min(length, 64)
    num_spaces = value.characters[" "]
    is_prose = num_spaces > FEW_SPACES and num_spaces / length > PROSE_SPACE_SHARE
    return (0.5 + min(entropy_bits / 128, 0.5)) * (PROSE_WEIGHT if is_prose else 1.0)


def _scan_texts(
    texts: pa.Array, min_score: float, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's secret spans, prefiltering the texts with Arrow's faster regex engine."""
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    matched_spans: set[tuple[int, int, int]] = set()

    def iter_matching_texts(pattern: str) -> Iterator[tuple[int, str]]:
        has_match = pc.match_substring_regex(texts, pattern.replace("(?ai:", "(?i:"))
        for row in pc.indices_nonzero(has_match).to_pylist():
            yield row, texts[row].as_py()

    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for row, text in iter_matching_texts(pattern):
            for match in re.finditer(pattern, text):
                if len(match[1]) >= min_length:
                    spans_by_row[row].append(
                        Span(kind, *match.span(0 if whole_matches else 1), 1.0)
                    )
                    matched_spans.add((row, *match.span(1)))
    for row, text in iter_matching_texts(ASSIGNMENT_MARKER_PATTERN):
        literals = find_sensitive_literals(text, min_score)
        spans_by_row[row] += [
            span
            for span in literals
            if (row, span.start, span.end) not in matched_spans
        ]
    return [
        sorted(spans, key=lambda s: (s.start, SECRET_KINDS.index(s.kind), s.end))
        for spans in spans_by_row
    ]


def _find_secrets_batch(
    texts: pa.Array, min_score: float, whole_matches: bool
) -> pa.Array:
    fields = zip(Span._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64()))
    return pa.array(
        _scan_texts(texts, min_score, whole_matches), pa.list_(pa.struct(fields))
    )


def _redact_secrets_batch(texts: pa.Array, mask: str, min_score: float) -> pa.Array:
    """Redact texts, returning null for those without secrets to avoid copying them to the JVM."""
    texts_with_spans = zip(texts, _scan_texts(texts, min_score))
    redacted = [
        _mask_spans(text.as_py(), spans, mask) if spans else None
        for text, spans in texts_with_spans
    ]
    return pa.array(redacted, pa.string())


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    segments, last_end = [], 0
    for span in spans:
        if not segments or span.start > last_end:
            segments.append(text[last_end : span.start])
        last_end = max(last_end, span.end)
    return mask.join([*segments, text[last_end:]])
