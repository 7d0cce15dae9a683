"""Encode term sets as sparse vectors for Spark ML, with no minimum frequency cut-off."""

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COORDINATES = 1 << 20


def build_term_encoder(
    df: DataFrame, column: str, output: str
) -> tuple[Transformer, int]:
    """Return an encoder from an array column to the vector ``output``, and the distinct term count.

    Each term gets its own feature index. Models are dense vectors that must fit in memory, so
    vocabularies larger than ``MAX_COORDINATES`` are hashed into that many features instead.
    """
    num_terms = df.select(F.explode(column)).distinct().count()
    if num_terms > MAX_COORDINATES:
        return (
            HashingTF(numFeatures=MAX_COORDINATES, inputCol=column, outputCol=output),
            num_terms,
        )
    vectorizer = CountVectorizer(
        vocabSize=max(num_terms, 1), inputCol=column, outputCol=output
    )
    return vectorizer.fit(df), num_terms
