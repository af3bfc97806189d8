"""Detect credentials by pattern matching and by the names they are assigned to.

A lexer parses assignments in source code and configuration files (``a = "x"``, ``"a": "x"``, ``A=x``, ``a => 'x'``,
``<a>x</a>``) into a name and the literals and references that make up its value. Constants are propagated through
references and concatenation, so a literal counts as a secret whenever it flows into a name such as ``db_password``.
Three regexes also detect secrets that need no context. Each text is scanned independently, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from marginlens.llm.documents import doc_id, limit_arrow_batch_size, valid_text

# Regex-based finding kinds: kind -> (pattern, capture group of the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# The lexer adds two kinds: a literal assigned to a sensitive name, and one propagated to such a name via constants.
KINDS = (*PATTERNS, "literal", "propagated")

# Confidence that a name holds a secret, keyed by its suffix (lowercased, with separators removed).
SENSITIVE_SUFFIXES = {
    **dict.fromkeys(
        ("password", "passwd", "passphrase", "secret", "credential", "credentials"), 1.0
    ),
    **dict.fromkeys(
        (
            "apikey",
            "accesskey",
            "encryptionkey",
            "privatekey",
            "secretkey",
            "signingkey",
        ),
        1.0,
    ),
    **dict.fromkeys(("token", "authorization", "pwd"), 0.8),
}
# Placeholder values that are not real secrets.
PLACEHOLDER = re.compile(
    r"(?i)change[_ -]?me|(?:your|example|dummy|placeholder|redacted)(?:[_ -].*)?|<.*>|\[.*\]|\{.*\}|\$\{.*\}|%\(.*"
)
MIN_SCORE = 0.5
MASK = "[REDACTED]"

ASSIGNMENT_TARGET = re.compile(
    r"""<(?P<element>[A-Za-z_][\w.-]*)>(?=[^<\s][^<\n]*</(?P=element)>)
      | (?<![\w.-])[.-]*(?P<name>[A-Za-z_][\w.-]*) (?:["']\]?)? [ \t]*
        (?: :[ \t]*(?:str|string|String|bytes)[ \t]*= | := | => | <- | =(?!=) | :(?![:/]) ) [ \t]*""",
    re.VERBOSE,
)
OPERAND = re.compile(
    r'''[bfru]?(?: """(?P<long>[^"]*)""" | "(?P<double>[^"\\\n]*(?:\\.[^"\\\n]*)*)"
                 | '(?P<single>[^'\\\n]*(?:\\.[^'\\\n]*)*)' | `(?P<template>[^`\n]*)` )
      | (?P<bare>\$\{[\w.]+\}|[^\s"'`,;<>()\[\]{}]+) (?P<call>[(\[])?''',
    re.VERBOSE,
)
CONCATENATION = re.compile(r"""[ \t]*(?:\+|\|\|)\s*|[ \t]+\.[ \t]+|[ \t]*(?=["'])""")
INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*)\}|\$([A-Za-z_]\w*)")
# An unquoted value that matches is treated as a plain word or variable name, not a literal.
IDENTIFIER = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]*)*|\$\w+")


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Assignment(NamedTuple):
    """A target name, its literal spans, the assignments it references, and its full value's length and characters."""

    name: str
    literals: list[tuple[int, int]]
    sources: list[int]
    length: int
    characters: frozenset[str]


def scan_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings`` (``kind``, ``start``, ``end``, ``score``), sorted by start and kind.

    Offsets are zero-based, in code points, and end-exclusive. A regex finding spans the whole match and has score 1.
    A literal is reported if it scores at least ``min_score`` and is not already covered by regex findings. Texts are
    scanned in full, and a null text has no findings. Null and duplicate ids pass through, empty input returns no
    rows, and other columns are ignored.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long, score: double>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        finding_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "score": pa.float64(),
            }
        )
        return pa.array(
            [
                find_secrets(text, min_score) if text else []
                for text in _prefilter_texts(texts)
            ],
            pa.list_(finding_type),
        )

    return limit_arrow_batch_size(docs).select(
        doc_id(), scan_batch(valid_text()).alias("findings")
    )


def redact(
    docs: DataFrame, min_score: float = MIN_SCORE, mask: str = MASK
) -> DataFrame:
    """Replace each run of overlapping or adjacent findings with ``mask``, keeping all rows and columns of ``docs``.

    If ``n_chars`` is present, it is recomputed for redacted texts. All other rows, including those with null text,
    are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = [
            text and _mask_findings(text, find_secrets(text, min_score), mask)
            for text in _prefilter_texts(texts)
        ]
        return pa.array(redacted, pa.string())

    masked_df = limit_arrow_batch_size(docs).select(
        struct("*").alias("row"), redact_batch(valid_text()).alias("masked")
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", coalesce(F.length("masked"), "row.n_chars"))
    return masked_df.select(row.alias("row")).select("row.*")


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings for a single text, as described in :func:`scan_secrets`."""
    findings = [
        Finding(kind, *match.span(), 1.0)
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    covered = bytearray(len(text))
    for finding in findings:
        covered[finding.start : finding.end] = b"\1" * (finding.end - finding.start)
    findings += [
        literal
        for literal in _score_literals(text)
        if literal.score >= min_score and 0 in covered[literal.start : literal.end]
    ]
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None in the common case that it has no pattern match or sensitive keyword."""
    keyword_pattern = "|".join("[^a-z]*".join(suffix) for suffix in SENSITIVE_SUFFIXES)
    combined_pattern = "|".join(
        [*(pattern for pattern, _, _ in PATTERNS.values()), f"(?i:{keyword_pattern})"]
    )
    for text, is_candidate in zip(
        texts, pc.match_substring_regex(texts, combined_pattern).to_pylist()
    ):
        yield text.as_py() if is_candidate else None


def _score_literals(text: str) -> Iterator[Finding]:
    """Score assignments in reverse order, propagating each score to the constants the assignment references."""
    assignments = _parse_assignments(text)
    inherited_scores = [0.0] * len(assignments)
    for index, assignment in reversed(list(enumerate(assignments))):
        direct_score = _score_sensitivity(assignment.name) * _score_randomness(
            assignment
        )
        score = max(direct_score, inherited_scores[index])
        for source in assignment.sources:
            inherited_scores[source] = max(inherited_scores[source], score)
        if score:
            for span in assignment.literals:
                yield Finding(
                    "literal" if direct_score == score else "propagated", *span, score
                )


def _parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source order. A reference resolves to the latest assignment to that name."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    for name, operands in _tokenize_assignments(text):
        literals, sources, literal_text = [], [], ""
        for is_quoted, start, end in operands:
            value = text[start:end]
            references = [
                braced or plain for braced, plain in INTERPOLATION.findall(value)
            ] + [value] * (not is_quoted)
            sources += [
                symbol_table[reference]
                for reference in references
                if reference in symbol_table
            ]
            is_reference = not is_quoted and (
                value in symbol_table or IDENTIFIER.fullmatch(value)
            )
            literal_part = INTERPOLATION.sub(
                lambda match: "" if match[1] or match[2] in symbol_table else match[0],
                value,
            )
            if literal_part and not is_reference and not PLACEHOLDER.fullmatch(value):
                literals.append((start, end))
                literal_text += literal_part
        length = min(
            len(text),
            len(literal_text) + sum(assignments[source].length for source in sources),
        )
        characters = frozenset(literal_text).union(
            *(assignments[source].characters for source in sources)
        )
        symbol_table[name] = len(assignments)
        assignments.append(Assignment(name, literals, sources, length, characters))
    return assignments


def _tokenize_assignments(
    text: str, position: int = 0, limit: int | None = None
) -> Iterator[tuple[str, list[tuple[bool, int, int]]]]:
    """Yield each assignment's target name and its operands as ``(is_quoted, start, end)`` tuples.

    Quoted values are rescanned one level deep to find embedded settings such as ``"Server=db;Pwd=x"``.
    """
    end = len(text) if limit is None else limit
    while target := ASSIGNMENT_TARGET.search(text, position, end):
        position, operands = target.end(), []
        if target["element"]:
            operands.append((True, position, text.index("<", position)))
        while not target["element"] and (operand := OPERAND.match(text, position, end)):
            position = operand.end()
            if operand["call"]:
                break
            operands.append(
                (operand.lastgroup != "bare", *operand.span(operand.lastgroup))
            )
            if not (concat_match := CONCATENATION.match(text, position, end)):
                break
            position = concat_match.end()
        yield target["element"] or target["name"], operands
        for is_quoted, *span in operands:
            if is_quoted and limit is None:
                yield from _tokenize_assignments(text, *span)


def _score_sensitivity(name: str) -> float:
    normalized_name = re.sub("[^a-z]", "", name.lower())
    return max(
        (
            weight
            for suffix, weight in SENSITIVE_SUFFIXES.items()
            if normalized_name.endswith(suffix)
        ),
        default=0.0,
    )


def _score_randomness(assignment: Assignment) -> float:
    """Score a value from 0 to 1 by its length, distinct characters and character classes, penalizing prose."""
    char_classes = {
        (char.islower(), char.isupper(), char.isdigit())
        for char in assignment.characters
        if not char.isspace()
    }
    base_score = min(1.0, assignment.length / 10) * min(
        1.0, len(assignment.characters) / 6
    )
    is_prose = " " in assignment.characters and not any(
        map(str.isdigit, assignment.characters)
    )
    return (
        base_score
        * min(1.0, 0.4 + 0.2 * len(char_classes))
        * (0.45 if is_prose else 1.0)
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str | None:
    """Return the text with its findings masked, or None if there are no findings."""
    parts, position = [], 0
    for finding in findings:
        if finding.start > position or not parts:
            parts += [text[position : finding.start], mask]
        position = max(position, finding.end)
    return "".join([*parts, text[position:]]) if findings else None
