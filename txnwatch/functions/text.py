"""Case- and accent-insensitive text keys.

``fold`` maps a string to a key under which two strings are equal exactly when they are
equal after removing combining marks (canonical decomposition) and case folding. Spaces
stay significant, trailing ones included. The letter table is derived from Unicode's
decompositions and case foldings, so the work stays in the JVM as ``translate``, ``replace``
and ``regexp_replace``.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

def _bare(text: str) -> str:
    """Canonical decomposition without combining marks."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")


@lru_cache
def _letters() -> tuple[dict[str, str], dict[str, str]]:
    """Letters that fold to one other letter, and those that fold to several (as the German sharp s does)."""
    one, several = {}, {}
    for letter in map(chr, range(sys.maxunicode + 1)):
        # Korean syllables have no marks; they are spelt out apart.
        if letter.isalpha() and not "가" <= letter <= "힣":
            folded = _bare(_bare(letter).casefold())
            if folded not in ("", letter):
                (one if len(folded) == 1 else several)[letter] = folded
    return one, several


def _spell_hangul(c: Column) -> Column:
    """Text with each Korean syllable written as its two or three letters, as decomposed text has them.

    Syllables are numbered by first letter, vowel and last letter, of which there are 19, 21
    and 28 with none.
    """
    letter = lambda code: F.decode(F.unhex(F.hex(code)), "UTF-16BE")

    def spell(sign: Column) -> Column:
        n = F.ascii(sign) - F.lit(ord("가"))
        first, vowel, last = F.floor(n / 588), F.floor(n % 588 / 28), n % 28
        ending = F.when(last > 0, letter(last + 0x11A7)).otherwise("")
        return F.when(sign.between("가", "힣"), F.concat(letter(first + 0x1100), letter(vowel + 0x1161), ending)).otherwise(sign)

    return F.when(c.rlike("[가-힣]"), F.array_join(F.transform(F.split(c, ""), spell), "")).otherwise(c)


def fold(c: Column) -> Column:
    """Comparison key ignoring case and accents, keeping every space."""
    return fold_letters(_spell_hangul(c))


def fold_letters(c: Column) -> Column:
    """The key of ``fold`` with Korean syllables left as written, for counting characters."""
    one, several = _letters()
    single = F.regexp_replace(F.translate(c, "".join(one), "".join(one.values())), r"\p{M}", "")
    return reduce(lambda text, pair: F.replace(text, *map(F.lit, pair)), several.items(), single)
