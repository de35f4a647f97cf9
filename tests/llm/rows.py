"""Small document tables made up for the tests, odd rows included."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = [f"word{k}" for k in range(400)]
LONG = " ".join(WORDS[k * k % 400] + str(k % 97) for k in range(30_000))

# Made up: nulls in every column, empty and blank texts, repeated rows, a text without
# letters, a very long one, and a column named like one that some operators add.
ODD = [
    (1, " ".join(WORDS[:100]), "en", "a", 1, "x"),
    (1, " ".join(WORDS[:100]), "en", "a", 1, "x"),
    (2, " ".join(WORDS[:98]) + " other words", "en", "a", 1, None),
    (3, None, "en", "b", None, "x"),
    (4, "", None, "b", 0, "x"),
    (5, " \n\t ", "en", None, 3, "x"),
    (6, "12 34 !!", "en", "a", 8, "x"),
    (None, " ".join(WORDS[:100]), "en", "a", 1, "x"),
    (7, LONG, "en", "a", len(LONG), "x"),
    (8, "two words", "en", "a", 9, "x"),
    (9, "Two words", "en", "a", 9, "x"),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ODD, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
