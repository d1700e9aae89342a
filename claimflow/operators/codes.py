"""Diagnosis-code cleaning: free-text ICD-10 entries to one row per code fragment.

Clinicians type diagnoses as free text: lists, brackets, quotes, ``&``, codes glued
together, ranges, words. The cleaning is a narrow plan (scan, one generator, projection)
with no shuffle: every step is a built-in array or string expression, and the pieces
are exploded once at the end.

Steps, in order:

1. split on ``,``; per piece delete ``"`` and ``'``, then the text ``nan``; trim white
   space; drop one final ``.``; upper-case;
2. split on ``&``; if the unsplit piece lacks an ASCII letter or a digit every part is ``''``;
3. split on single spaces; parts longer than 10 characters become ``''``; trim;
4. repair glued codes (fixed rules, or the code pattern in :func:`pattern_repair`);
5. split on ``,``; parts become ``''`` unless the unsplit token has a letter and a digit;
6. delete ``.``, ``[``, ``]``, ``\\`` and ``/``;
7. keep the result when it is 3 to 6 characters long, else NULL.

No row is removed or de-duplicated; NULL text gives no row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import literal_split, trim_ws

# The fixed repair list: exact token -> replacement, as maintained by the claims team.
# Most separate two codes typed together; a few are deliberate no-ops or truncations.
REPAIR_RULES: tuple[tuple[str, str], ...] = (
    ("J00K29.7", "J00,K29.7"),
    ("J00A69.0", "J00,A69.0"),
    ("A09Z71.0", "A09,Z71.0"),
    ("K30.A01", "K30,A01"),
    ("H10.L66.4", "H10,L66.4"),
    ("L50.K30", "L50,K30"),
    ("K30.J00", "K30,J00"),
    ("R50.9R51", "R50.9,R51"),
    ("J00R05K30", "J00,R05,K30"),
    ("H61.2H60.8", "H61.2,H60.8"),
    ("E78.0E79.0", "E78.0,E79.0"),
    ("J00.J02.9", "J00,J02.9"),
    ("M54.5Z09.8", "M54.5,Z09.8"),
    ("K05.6Z09.8", "K05.6Z09.8"),
    ("J06.9J02.9", "J06.9,J02.9"),
    ("L23.9Z09.8", "L23.9,Z09.8"),
    ("B35.1B35.4", "B35.1,B35.4"),
    ("K30R50.9", "K30,R50.9"),
    ("J00R50.9", "J00,R50.9"),
    ("N39.0Z09.7", "N39.0,Z09.7"),
    ("J00K52.9", "J00,K52.9"),
    ("J45.9Z09.8", "J45.9,Z09.8"),
    ("R50.9J00", "R50.9,J00"),
    ("A15.0Z09.8", "A15.0,Z09.8"),
    ("M72.2Z09.8", "M72.2,Z09.8"),
    ("J00G43.0", "J00,G43.0"),
    ("J06.9K30", "J06.9,K30"),
    ("M72.202", "M72.2"),
    ("R42.R51", "R42,R51"),
    ("K30.R11", "K30,R11"),
    ("L50.0Z09.8", "L50.0,Z09.8"),
    ("N75.1N75.0", "N75.1,N75.0"),
    ("Z71.0H10.3", "Z71.0,H10.3"),
    ("J00Z71.0", "J00,Z71.0"),
    ("Z71.0J30.0", "Z71.0,J30.0"),
    ("M10.9M79.1", "M10.9,M79.1"),
    ("I15Z09.8", "I15,Z09.8"),
    ("N61.X04", "N61,X04"),
    ("J11.R50.9", "J11,R50.9"),
    ("N76.0B35.6", "N76.0,B35.6"),
    ("J02.8J00", "J02.8,J00"),
    ("J00H10.3", "J00,H10.3"),
    ("K12.0A69.1", "K12.0,A69.1"),
    ("K52.9.9", "K52.9.9"),
    ("R10.0N94.6", "R10.0,N94.6"),
    ("K52.8J00", "K52.8,J00"),
    ("N39.0Z09.8", "N39.0,Z09.8"),
    ("G44.2Z09.8", "G44.2,Z09.8"),
    ("B35.6Z09.8", "B35.6,Z09.8"),
    ("K59.1A09", "K59.1,A09"),
    ("M79.1M54.5", "M79.1,M54.5"),
    ("R50.9R10.4", "R50.9,R10.4"),
    ("G43.9Z09.8", "G43.9,Z09.8"),
    ("K59.0K30", "K59.0,K30"),
    ("B35.6B35.3", "B35.6,B35.3"),
    ("N39.9Z09.8", "N39.9,Z09.8"),
    ("S09.9Z09.8", "S09.9,Z09.8"),
    ("Z71.0Z00.2", "Z71.0,Z00.2"),
    ("K62.5Z09.8", "K62.5,Z09.8"),
    ("E78.0Z09.8", "E78.0,Z09.8"),
    ("K30.R50.9", "K30,R50.9"),
    ("F51.F32.9", "F51,F32.9"),
    ("K02.9Z71.3", "K02.9,Z71.3"),
    ("A01.4A09", "A01.4,A09"),
    ("E78.0Z71.9", "E78.0,Z71.9"),
    ("R52K04.0", "R52,K04.0"),
    ("Z71.0A09", "Z71.0,A09"),
    ("G43Z09.8", "G43,Z09.8"),
    ("K12.0Z09.8", "K12.0,Z09.8"),
    ("N39.0N21.9", "N39.0,N21.9"),
    ("T14.9Z09.8", "T14.9,Z09.8"),
    ("T01.9M79.1", "T01.9,M79.1"),
    ("R50.9L98.9", "R50.9,L98.9"),
    ("L30.9G37.2", "L30.9,G37.2"),
    ("R10.4N94.6", "R10.4,N94.6"),
    ("R50.9L30.9", "R50.9,L30.9"),
    ("K30G44.2", "K30,G44.2"),
    ("R52.9Z09.8", "R52.9,Z09.8"),
    ("J01.2Z09.8", "J01.2,Z09.8"),
    ("L08.9Z09.8", "L08.9,Z09.8"),
    ("D10-D36", "D10,D36"),
    ("R50K59.1", "R50,K59.1"),
    ("H10.K59.0", "H10,K59.0"),
    ("H60Z09.8", "H60,Z09.8"),
    ("Z71.0J00", "Z71.0,J00"),
    ("K59.1K30", "K59.1,K30"),
    ("J00.K30", "J00,K30"),
    ("B34.2Z09.8", "B34.2,Z09.8"),
    ("A09.0Z09.8", "A09.0,Z09.8"),
    ("K59.0Z09.8", "K59.0,Z09.8"),
    ("J00K12.0", "J00,K12.0"),
    ("R05.R50.9", "R05,R50.9"),
    ("J00J02.9", "J00,J02.9"),
    ("B34.9Z09.8", "B34.9,Z09.8"),
    ("A01.2J06.9", "A01.2,J06.9"),
    ("K59.1Z09.8", "K59.1,Z09.8"),
    ("A09Z09.8", "A09,Z09.8"),
    ("R11.K30", "R11,K30"),
    ("M13.9Z09.8", "M13.9,Z09.8"),
    ("E14.900", "E14. 9"),
    ("R50.9Z09.8", "R50.9,Z09.8"),
    ("J02.9Z09.8", "J02.9,Z09.8"),
    ("M79.1Z09.8", "M79.1,Z09.8"),
    ("J00J02.0", "J00,J02.0"),
    ("J00.R50.9", "J00,R50.9"),
    ("K30Z09.8", "K30,Z09.8"),
    ("J06.9Z09.8", "J06.9,Z09.8"),
    ("J00Z09.8", "J00,Z09.8"),
    ("J00K30", "J00,K30"),
    ("R51J00", "R51,J00"),
    ("K30R42", "K30,R42"),
    ("R42R11", "R42,R11"),
    ("R05R11", "R05,R11"),
    ("K30J00", "K30,J00"),
    ("J00I10", "J00,I10"),
    ("K30R11", "K30,R11"),
    ("R51K30", "R51,K30"),
)

# One ICD-10-shaped code: a capital letter, two digits, optionally '.' and one digit.
CODE_PATTERN = r"[A-Z][0-9]{2}(?:\.[0-9])?"
# A token made wholly of two or more such codes, back to back or joined by '.' or '-'.
GLUED_CODES_PATTERN = rf"^{CODE_PATTERN}(?:[.-]?{CODE_PATTERN})+$"

MAX_TOKEN_CHARS = 10
MIN_CODE_CHARS = 3
MAX_CODE_CHARS = 6


def _has_letter_and_digit(c: Column) -> Column:
    return F.regexp_like(c, F.lit("[a-zA-Z]")) & F.regexp_like(c, F.lit("[0-9]"))


def _scrub_piece(p: Column) -> Column:
    """Step 1 for one comma piece."""
    no_quotes = F.replace(F.replace(p, F.lit('"'), F.lit("")), F.lit("'"), F.lit(""))
    no_nan = F.replace(no_quotes, F.lit("nan"), F.lit(""))
    return F.upper(F.regexp_replace(trim_ws(no_nan), r"\.\z", ""))


def _ampersand_parts(piece: Column) -> Column:
    """Step 2: the piece's '&' parts, all blanked when the piece has no letter or digit."""
    keep = _has_letter_and_digit(piece)
    return F.transform(literal_split(piece, "&"), lambda part: F.when(keep, part).otherwise(F.lit("")))


def _space_parts(part: Column) -> Column:
    """Step 3: single-space parts, overlong ones blanked, then trimmed."""
    return F.transform(
        literal_split(part, " "),
        lambda w: trim_ws(F.when(F.length(w) > MAX_TOKEN_CHARS, F.lit("")).otherwise(w)),
    )


def tokenize(text: Column) -> Column:
    """Steps 1-3: the array of tokens a diagnosis text yields (NULL text gives NULL)."""
    pieces = F.transform(literal_split(text, ","), _scrub_piece)
    parts = F.flatten(F.transform(pieces, _ampersand_parts))
    return F.flatten(F.transform(parts, _space_parts))


def rule_repair(rules: Sequence[tuple[str, str]] = REPAIR_RULES) -> Callable[[Column], Column]:
    """Step 4 with an exact-match rule list, held as one literal map in the plan."""
    table = F.create_map(*[F.lit(x) for pair in rules for x in pair])
    return lambda token: F.coalesce(F.element_at(table, token), token)


def pattern_repair(token: Column) -> Column:
    """Step 4 by pattern: split a token made wholly of glued codes, leave any other token."""
    codes = F.array_join(F.regexp_extract_all(token, F.lit(CODE_PATTERN), 0), ",")
    return F.when(F.regexp_like(token, F.lit(GLUED_CODES_PATTERN)), codes).otherwise(token)


def _final_parts(token: Column) -> Column:
    """Step 5: comma parts of a repaired token, blanked unless the token has a letter and digit."""
    keep = _has_letter_and_digit(token)
    return F.transform(literal_split(token, ","), lambda part: F.when(keep, part).otherwise(F.lit("")))


def canonical_code(c: Column) -> Column:
    """Steps 6-7: delete '.', '[', ']', '\\', '/' and keep 3 to 6 characters, else NULL."""
    stripped = F.translate(c, ".[]\\/", "")
    return F.when(F.length(stripped).between(MIN_CODE_CHARS, MAX_CODE_CHARS), stripped)


def clean_codes(text: Column, repair: Callable[[Column], Column] | None = None) -> Column:
    """Array of cleaned codes (NULL entries kept) for one diagnosis text."""
    repair = repair or rule_repair()
    tokens = tokenize(text)
    parts = F.flatten(F.transform(tokens, lambda t: _final_parts(repair(t))))
    return F.transform(parts, canonical_code)


def diagnosis_codes(ledger: DataFrame, repair: Callable[[Column], Column] | None = None, id_col: str = "consultation_id", text_col: str = "icdx") -> DataFrame:
    """One row per code fragment of every ledger row: ``(consultation_id, icdx)``."""
    return ledger.select(F.col(id_col).alias("consultation_id"), F.explode(clean_codes(F.col(text_col), repair)).alias("icdx"))


def step3_tokens(ledger: DataFrame, id_col: str = "consultation_id", text_col: str = "icdx") -> DataFrame:
    """Tokens after step 3, one row each, before any repair."""
    return ledger.select(F.col(id_col).alias("consultation_id"), F.explode(tokenize(F.col(text_col))).alias("token"))


def repair_rules_frame(spark, rules: Sequence[tuple[str, str]] = REPAIR_RULES) -> DataFrame:
    """The repair list as a two-column DataFrame (token, replacement)."""
    return spark.createDataFrame(list(rules), "token string, replacement string")
