"""Name cleaning: accent folding, punctuation removal, legal-status phrases, tiers.

Company keys are cleaned names, so these rules decide whether filings, lines and
the company register join up.  All of them are built from ``translate``,
``replace`` and ``regexp_replace`` so they run as native expressions.
"""

from __future__ import annotations

import json
import unicodedata
from functools import reduce
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters with no canonical decomposition, folded the way transliteration does.
_MULTI_LETTER_FOLDS = {
    "ß": "ss", "ẞ": "SS", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "Þ": "TH", "þ": "th",
    "Ĳ": "IJ", "ĳ": "ij", "Ŋ": "NG", "ŋ": "ng", "ŉ": "'n",
}
_SINGLE_LETTER_FOLDS = {
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d", "Ł": "L", "ł": "l",
    "Ħ": "H", "ħ": "h", "ı": "i", "ŀ": "l", "Ŀ": "L", "ĸ": "k", "Ŧ": "T", "ŧ": "t",
    "º": "o", "ª": "a",
}


def _latin_fold_table() -> tuple[str, str]:
    """Accented Latin letters (Latin-1 Supplement to Latin Extended Additional) and their base letter.

    Built by rule from the Unicode decomposition: a letter whose decomposition
    starts with an ASCII letter followed only by combining marks folds to it.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFKD", ch)
        base, marks = decomposed[:1], decomposed[1:]
        if base.isascii() and base.isalpha() and marks and all(unicodedata.combining(m) for m in marks):
            src.append(ch)
            dst.append(base)
    for ch, base in _SINGLE_LETTER_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_SRC, _FOLD_DST = _latin_fold_table()

# Accents stored apart from their Latin letter; those of other scripts belong to their letters.
_SEPARATE_ACCENTS = r"(?<=\p{IsLatin})[\u0300-\u036F]+"

# Punctuation: the ASCII set plus every Unicode punctuation character.
_PUNCTUATION = r"[\p{Punct}\p{IsPunctuation}]"

# Legal-status phrases removed from cleaned company names (liquidation and
# court recovery), with any run of whitespace between the words.
LEGAL_STATUS_PHRASES = ["EM LIQUIDACAO EXTRAJUDICIAL", "EM RECUPERACAO JUDICIAL", "EM REC JUDICIAL"]

# Listing tier codes and their long names, in the order they are tried.
LISTING_TIERS = [
    ("NM", "Cia. Novo Mercado"),
    ("N1", "Cia. Nível 1 de Governança Corporativa"),
    ("N2", "Cia. Nível 2 de Governança Corporativa"),
    ("MA", "Cia. Bovespa Mais"),
    ("M2", "Cia. Bovespa Mais Nível 2"),
    ("MB", "Cia. Balcão Org. Tradicional"),
    ("DR1", "BDR Nível 1"),
    ("DR2", "BDR Nível 2"),
    ("DR3", "BDR Nível 3"),
    ("DRE", "BDR de ETF"),
    ("DRN", "BDR Não Patrocinado"),
]

# Characters of the named references, as one JSON text that Spark turns into a map while it
# plans; the ampersand is decoded last, on its own.
_NAMED_ENTITIES = json.dumps({name: chr(code) for name, code in name2codepoint.items() if name != "amp"} | {"apos": "'"})


def fold_letters(c: Column) -> Column:
    """Replace accented Latin letters by their ASCII base letters, keeping case."""
    c = F.regexp_replace(F.translate(c, _FOLD_SRC, _FOLD_DST), _SEPARATE_ACCENTS, "")
    return reduce(lambda acc, kv: F.replace(acc, F.lit(kv[0]), F.lit(kv[1])), _MULTI_LETTER_FOLDS.items(), c)


def fold_accents(c: Column) -> Column:
    """Fold accented letters to ASCII and upper-case; punctuation and other scripts stay."""
    return F.upper(fold_letters(c))


def collapse_spaces(c: Column) -> Column:
    """Collapse every run of Unicode whitespace (no-break space included) to one space and trim."""
    return F.trim(F.regexp_replace(c, r"(?U)\s+", " "))


def normalize_names(c: Column) -> Column:
    """Cleaned name: ASCII letters, punctuation deleted, upper case, single spaces.

    'Açúcar  União S.A.' becomes 'ACUCAR UNIAO SA'.  Null stays null and the
    function is idempotent.
    """
    c = fold_letters(c)
    c = F.regexp_replace(c, _PUNCTUATION, "")
    return collapse_spaces(F.upper(c))


def strip_legal_status(c: Column) -> Column:
    """Remove liquidation and court-recovery phrases from a cleaned name."""
    pattern = "|".join(r"\s+".join(phrase.split()) for phrase in LEGAL_STATUS_PHRASES)
    return collapse_spaces(F.regexp_replace(c, pattern, ""))


def expand_listing_tier(c: Column) -> Column:
    """Replace the first listing-tier code found in the text by its long name, then clean.

    Text holding none of the codes passes through unchanged.
    """
    out = c
    for code, long_name in reversed(LISTING_TIERS):
        out = F.when(F.instr(c, code) > 0, normalize_names(F.replace(c, F.lit(code), F.lit(long_name)))).otherwise(out)
    return out


def decode_entities(c: Column) -> Column:
    """Decode HTML character references: named ones and numeric ones; unknown names stay.

    Text without an ampersand is returned as it is, without running the decoders.
    """
    return F.when(F.instr(c, "&") > 0, _decode_references(c)).otherwise(c)


def _decode_references(c: Column) -> Column:
    characters = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")
    named = F.regexp_extract_all(c, F.lit(r"&([A-Za-z]+[0-9]*);"), 1)
    out = F.aggregate(
        F.array_distinct(named), c,
        lambda acc, n: F.replace(acc, F.concat(F.lit("&"), n, F.lit(";")),
                                 F.coalesce(F.try_element_at(characters, n), F.concat(F.lit("&"), n, F.lit(";")))),
    )
    decimal = F.regexp_extract_all(out, F.lit(r"&#([0-9]{1,7});"), 1)
    out = F.aggregate(
        F.array_distinct(decimal), out,
        lambda acc, n: F.replace(acc, F.concat(F.lit("&#"), n, F.lit(";")), _code_point(F.conv(n, 10, 16))),
    )
    hexa = F.regexp_extract_all(out, F.lit(r"&#[xX]([0-9a-fA-F]{1,6});"), 1)
    out = F.aggregate(
        F.array_distinct(hexa), out,
        lambda acc, h: F.replace(
            F.replace(acc, F.concat(F.lit("&#x"), h, F.lit(";")), _code_point(h)),
            F.concat(F.lit("&#X"), h, F.lit(";")), _code_point(h)),
    )
    return F.replace(out, F.lit("&amp;"), F.lit("&"))


def _code_point(hex_digits: Column) -> Column:
    """The character of a code point given as hexadecimal text (UTF-32 decoding)."""
    return F.coalesce(F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32"), F.lit(""))
