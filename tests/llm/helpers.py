"""Small tables for the tests of the training-data operators. All texts are made up."""

from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, size long, tokens string"


def documents(spark, rows):
    """Rows of (doc_id, text, source), with extra columns whose names clash with internal ones."""
    full = [(i, text, None, source, -1, "extra") for i, text, source in rows]
    return spark.createDataFrame(full, SCHEMA)


ODD = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t ", None),
    (4, "one", "b"),
    (5, "same words in this text here", "b"),
    (5, "same words in this text here", "b"),
    (6, "long " * 30_000, "a"),
    (7, "tab\tand other blanks  \n\n end ", "c"),
    (8, "Größe, élan & <|endoftext|> !!", None),
]


def plain(rows: list[Row]) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=repr)
