"""Case-insensitive whole-word search. A word is a maximal run of Unicode letters and digits."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, regexp_like

_WORD_CHARACTER = r"[\p{L}\p{N}]"


def _whole_word_pattern(word: str) -> Column:
    if not word.isalnum():
        raise ValueError(f"a search word holds only letters and digits: {word!r}")
    # The lookbehind comes last so that its expensive Unicode check runs only where the word matched. It
    # spans up to two chars because Java stores a letter above U+FFFF as a surrogate pair.
    return lit(f"(?iu){word}(?!{_WORD_CHARACTER})(?<!{_WORD_CHARACTER}{{1,2}}{word})")


def has_word(text: Column | str, word: str) -> Column:
    return regexp_like(text, _whole_word_pattern(word))


def count_word(text: Column | str, word: str) -> Column:
    return regexp_count(text, _whole_word_pattern(word))
