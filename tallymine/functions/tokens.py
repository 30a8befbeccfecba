"""Five regex-based tokenizers that run natively in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
)


@dataclass(frozen=True)
class Tokenizer:
    """Removes the substring ``deleted``, extracts group 1 of each ``pattern`` match, then optionally lowercases.

    Lowercasing comes last because it can move a character into or out of the word character class.
    """

    name: str
    pattern: str
    lowercase: bool = False
    deleted: str = ""

    def spellings(self, text: Column) -> Column:
        """Extract the tokens of ``text`` in order, preserving case. Null text returns null."""
        if self.deleted:
            text = replace(text, lit(self.deleted))
        return regexp_extract_all(text, lit(self.pattern), 1)

    def fold(self, raw_token: Column) -> Column:
        """Lowercase a single token if ``lowercase`` is set."""
        return lower_case(raw_token) if self.lowercase else raw_token

    def tokens(self, text: Column) -> Column:
        """Extract the tokens of ``text`` in order, lowercased if configured. Null text returns null."""
        raw_tokens = self.spellings(text)
        return transform(raw_tokens, lower_case) if self.lowercase else raw_tokens


def lower_case(text: Column) -> Column:
    """Apply Unicode default lowercasing. Plain ``lower`` would depend on each executor's JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def normalize(text: Column) -> Column:
    """Remove apostrophes, replace anything else but ASCII letters and digits with spaces, and lowercase."""
    return lower_case(regexp_replace(replace(text, lit("'")), "[^A-Za-z0-9]", " "))


# Word boundaries are defined explicitly because the meaning of \b differs between Java versions.
_WORD_CHARS = r"\p{L}\p{Nd}_"
_BLANK_PATTERN = r"[ \t\x0B\f]"
_BOUNDARY_TOKEN_PATTERN = (
    rf"(?:{_BLANK_PATTERN}++(?=[{_WORD_CHARS}]))?"  # leading whitespace before a word
    rf"([{_WORD_CHARS}]++"  # a word,
    rf"|[^{_WORD_CHARS}\r\n]++(?![{_WORD_CHARS}])"  # or non-word characters up to the end of the line,
    rf"|[^{_WORD_CHARS}\r\n]*[^{_WORD_CHARS}\s])"  # or non-word characters up to the whitespace before the next word
    rf"{_BLANK_PATTERN}*+"
)

#: Words and the punctuation between them, preserving case: ``Can't go.`` becomes ``Can ' t go .``
BOUNDARY = Tokenizer("boundary", _BOUNDARY_TOKEN_PATTERN)
#: Lowercase ASCII letters and digits, with apostrophes removed: ``cant go``
NORMALIZED = Tokenizer("normalized", r"([A-Za-z0-9]+)", lowercase=True, deleted="'")
#: Unicode words, preserving apostrophes and case: ``Can't go``
APOSTROPHE = Tokenizer("apostrophe", r"([\p{L}\p{N}_']+)")
#: Lowercase Unicode words, preserving apostrophes: ``can't go``
LOWERCASE = Tokenizer("lowercase", APOSTROPHE.pattern, lowercase=True)
#: Lowercase Unicode words, split at apostrophes: ``can t go``
PLAIN = Tokenizer("plain", r"([\p{L}\p{N}_]+)", lowercase=True)

TOKENIZERS = {
    tokenizer.name: tokenizer
    for tokenizer in (BOUNDARY, NORMALIZED, APOSTROPHE, LOWERCASE, PLAIN)
}


def is_word(token: Column) -> Column:
    """Check whether a ``BOUNDARY`` token is a word rather than punctuation or whitespace."""
    return token.rlike(rf"\A[{_WORD_CHARS}]")
