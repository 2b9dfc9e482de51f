"""What a word and a line are, as JVM expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    substr,
    when,
)

# Words end at space, tab, line feed, carriage return and form feed, and at nothing else.
WORD_PATTERN = r"[^ \t\n\r\f]+"
# A line with its terminator (CRLF, CR or LF), or a non-empty remainder.
LINE_PATTERN = r"[^\r\n]*+(?:\r\n|\r|\n)|[^\r\n]++"
# Long texts are split into lines a page at a time.
LINE_CHUNK_PATTERN = rf"(?:{LINE_PATTERN}){{1,63}}+"
# Very long texts are split into words a passage at a time. A passage ends where a word does.
PASSAGE_LENGTH = 1 << 18
PASSAGE_PATTERN = rf"(?s).{{1,{PASSAGE_LENGTH}}}+(?:{WORD_PATTERN})?"
# Everything from a token's first to its last character that is not punctuation.
TRIM_PUNCTUATION_PATTERN = r"(?s)\A\p{P}*+(.*\P{P})"
BYTE_ORDER_MARK = "\ufeff"


def words(text: Column | str) -> Column:
    """The words of a text in order, with case, punctuation and Unicode form unchanged."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_passages(text: str) -> Column:
    """A text cut between words into pieces whose arrays of words take little memory."""
    is_long = octet_length(text) > PASSAGE_LENGTH
    return when(is_long, regexp_extract_all(text, lit(PASSAGE_PATTERN), 0)).otherwise(
        array(text)
    )


def count_words(text: Column | str) -> Column:
    """The number of words in a text."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def split_lines_keep_ends(text: Column | str) -> Column:
    """The lines of a text, each with its terminator."""
    return regexp_extract_all(text, lit(LINE_PATTERN), 0)


def strip_byte_order_mark(text: Column) -> Column:
    """The text without one leading byte-order mark."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def fold(token: Column | str) -> Column:
    """A token in lower case without surrounding punctuation; empty if nothing is left."""
    return lower(regexp_extract(token, TRIM_PUNCTUATION_PATTERN, 1))


def is_hidden(file_name: Column) -> Column:
    """Whether a name marks a file as bookkeeping rather than input."""
    return file_name.startswith("_") | file_name.startswith(".")
