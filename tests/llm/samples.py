"""Small made-up documents with the odd cases every operator must survive."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, n long, words long"

# Texts invented for the tests.
ODD_TEXTS = [
    None, "", " ", "\n", "  ", "one", " two words", "tail\n", "a  b   c", "x \n y", "tab\there \t gone",
    "It's we'll they'd 123 45.6!! ??", "über größe façade niño 漢字 かな 🙂🙂", "line\n\n\nline\nline",
    "nul\0 byte \0x", "<|endoftext|> in <|endoftext|>text <|endoftext|>\nend", "no-break space  wide 　end",
    "\x1c odd \x85 spaces\x1f here", "same text here", "same text here", "SAME text here", "A" * 5000,
    "word " * 3000, " ".join(f"w{i}" for i in range(4000)),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts, a repeated row, a row without id, and columns no operator expects."""
    rows = [(i, text, "en", f"src{i % 3}", len(text or ""), "r", "k", i, i) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id", None, None, None, None, None, None, None), (99, *[None] * 8)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
