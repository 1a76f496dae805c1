"""Text column functions shared by every cleaning job.

All functions build native Spark SQL expressions, so they run inside
whole-stage code generation; no Python runs per row. Each ``*_sql`` function
returns SQL text (for composition); the plain function returns a Column.
Arguments are column names or ``Sql`` fragments.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column

from marketlake import rules
from marketlake.functions.sqltext import Sql, arg, column, in_list, let_sql, literal

# Characters Python's str.strip() and str.split() treat as white space.
WHITESPACE = "".join(map(chr, [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# Its ASCII part, as a Java regex character class (written for a SQL string literal).
ASCII_WHITESPACE_CLASS = "[\\\\x{9}-\\\\x{d}\\\\x{1c}-\\\\x{20}]"
# All of it, to match a value together with the white space around it.
WHITESPACE_CLASS = ("[\\\\x{9}-\\\\x{d}\\\\x{1c}-\\\\x{20}\\\\x{85}\\\\x{a0}\\\\x{1680}\\\\x{2000}-\\\\x{200a}"
                    "\\\\x{2028}\\\\x{2029}\\\\x{202f}\\\\x{205f}\\\\x{3000}]")
# Separator of the packed lookup arrays: a private-use character, which is
# neither a lookup key nor part of any (ASCII) residue.
_PACK = "\ue000"


def strip_whitespace_sql(c) -> Sql:
    """Remove leading and trailing white space, Unicode spaces included."""
    return Sql(f"btrim({arg(c)}, {literal(WHITESPACE)})")


def collapse_ascii_whitespace_sql(c) -> Sql:
    """Turn every run of ASCII white space into one space and trim the ends."""
    return Sql(f"regexp_replace(regexp_replace({arg(c)}, '{ASCII_WHITESPACE_CLASS}+', ' '), '^ | $', '')")


@functools.lru_cache(maxsize=1)
def _compatibility_tables():
    """Map each non-ASCII code point to the ASCII left after NFKD decomposition.

    Returns (one_from, one_to, multi_from, multi_to): characters whose ASCII
    residue is a single character (for ``translate``), and characters whose
    residue is longer (ligatures, fractions, abbreviations) with their
    residues. Characters with no ASCII residue are absent; a later step drops
    them.
    """
    one_from, one_to, multi = [], [], {}
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        residue = unicodedata.normalize("NFKD", ch).encode("ascii", "ignore").decode("ascii")
        if len(residue) == 1:
            one_from.append(ch)
            one_to.append(residue)
        elif len(residue) > 1:
            multi[ch] = residue
    keys = sorted(multi)
    return "".join(one_from), "".join(one_to), keys, [multi[k] for k in keys]


def fold_to_ascii_sql(c) -> Sql:
    """NFKD-decompose and keep only the ASCII characters of a text value."""
    # A repaired text is often ASCII but for U+FFFD, which has no residue. The large tables are only consulted for the rest.
    return let_sql("_unfolded", Sql(f"replace({arg(c)}, '\ufffd', '')"),
                   lambda s: Sql(f"CASE WHEN {s} RLIKE '^[\\\\x{{0}}-\\\\x{{7f}}]*$' THEN {s} ELSE {_fold_sql(s)} END"))


def _fold_sql(c: Sql) -> Sql:
    one_from, one_to, multi_from, multi_to = _compatibility_tables()
    # The map is built from two split literals, which Catalyst folds into one
    # constant. Rows holding a multi-character case are rare; translate (a
    # hash lookup per character) finds them cheaply.
    multi_map = (f"map_from_arrays(split({literal(_PACK.join(multi_from))}, '\\\\x{{e000}}'), "
                 f"split({literal(_PACK.join(multi_to))}, '\\\\x{{e000}}'))")
    expanded = (f"CASE WHEN length(translate({c}, {literal(''.join(multi_from))}, '')) < length({c}) "
                f"THEN array_join(transform(regexp_extract_all({c}, '(?s).', 0), "
                f"ch -> coalesce(element_at({multi_map}, ch), ch)), '') ELSE {c} END")
    return Sql(f"regexp_replace(translate({expanded}, {literal(one_from)}, {literal(one_to)}), "
               f"'[^\\\\x{{0}}-\\\\x{{7f}}]', '')")


def repair_latin1_misread_sql(c) -> Sql:
    """Re-read text as Latin-1 bytes and decode them as UTF-8.

    Characters above U+00FF vanish, and bytes that do not form valid UTF-8
    become U+FFFD (dropped later by the ASCII fold). This repairs UTF-8 text
    that was misread as Latin-1 ("SÃ£o" -> "São"), and also removes correctly
    accented letters, whose single Latin-1 byte is not valid UTF-8.
    """
    latin1_only = f"regexp_replace({arg(c)}, '[^\\\\x{{0}}-\\\\x{{ff}}]', '')"
    return Sql(f"make_valid_utf8(cast(encode({latin1_only}, 'ISO-8859-1') AS STRING))")


def normalize_text_sql(c, null_tokens=rules.NORMALIZED_NULL_TOKENS) -> Sql:
    """The shared text rule of all cleaners.

    Trim; null when the upper-cased text is a null token; otherwise repair a
    Latin-1 misread, fold to ASCII, collapse white space; empty becomes null.
    Pure-ASCII values skip the repair and fold, which cannot change them.
    """
    raw = arg(c)

    def is_token(text: Sql) -> str:
        # upper-casing never makes a text shorter
        return f"length({text}) <= {max(map(len, null_tokens))} AND upper({text}) IN {in_list(null_tokens)}"

    def settled(s: Sql) -> Sql:
        slow = collapse_ascii_whitespace_sql(fold_to_ascii_sql(repair_latin1_misread_sql(s)))
        return Sql(f"CASE WHEN {is_token(s)} THEN NULL "
                   f"WHEN {s} RLIKE '^[\\\\x{{0}}-\\\\x{{7f}}]*$' THEN {collapse_ascii_whitespace_sql(s)} ELSE {slow} END")

    full = let_sql("_settled", let_sql("_stripped", strip_whitespace_sql(c), settled), lambda s: Sql(f"CASE WHEN {s} != '' THEN {s} END"))
    # Most values are already clean: printable ASCII words separated by
    # single spaces. The rule leaves them unchanged unless they spell a null
    # token, so one anchored match settles them.
    return Sql(f"CASE WHEN {raw} RLIKE '^[!-~]+( [!-~]+)*\\\\z' THEN "
               f"(CASE WHEN {is_token(raw)} THEN NULL ELSE {raw} END) ELSE {full} END")


def title_case_sql(c) -> Sql:
    """Python-style title case of ASCII text: a capital after any non-letter.

    ``initcap`` only capitalises after a space, so a space is inserted after
    every other non-letter, ``initcap`` runs, and exactly those spaces are
    removed again ("santa d'oeste" -> "Santa D'Oeste"). Most names need none.
    """
    def cased(name: Sql) -> Sql:
        spaced = f"regexp_replace(lower({name}), '([^a-zA-Z ])', '$1 ')"
        return Sql(f"CASE WHEN {name} RLIKE '[^a-zA-Z ]' THEN regexp_replace(initcap({spaced}), '([^a-zA-Z ]) ', '$1') ELSE initcap({name}) END")

    return let_sql("_uncased", c, cased)


def recode_sql(c, mapping: dict) -> Sql:
    """Whole-value, case-sensitive recode in one pass; a target may be null.

    Values are looked up once, so A->B and B->C map A to B, not C.
    """
    c = arg(c)
    if not mapping:
        return c
    listed = ", ".join(f"{literal(k)}, {literal(_PACK if v is None else v)}" for k, v in mapping.items())
    return Sql(f"nullif(coalesce(element_at(map({listed}), {c}), {c}), '{_PACK}')")


def in_domain_sql(c, allowed) -> Sql:
    """Keep a value only when it is one of ``allowed``; otherwise null."""
    return let_sql("_listed", c, lambda value: Sql(f"CASE WHEN {value} IN {in_list(allowed)} THEN {value} END"))


def lower_sql(c) -> Sql:
    return Sql(f"lower({arg(c)})")


def upper_sql(c) -> Sql:
    return Sql(f"upper({arg(c)})")


def normalize_text(c, null_tokens=rules.NORMALIZED_NULL_TOKENS) -> Column:
    return column(normalize_text_sql(c, null_tokens))


def title_case(c) -> Column:
    return column(title_case_sql(c))


def recode(c, mapping: dict) -> Column:
    return column(recode_sql(c, mapping))


def in_domain(c, allowed) -> Column:
    return column(in_domain_sql(c, allowed))
