"""Stop word lists."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from tallyloom.runtime.small import collect_bounded

MAX_STOPWORDS = 100_000


def load_stopwords(word_pieces: DataFrame) -> list[str]:
    """Collect the word pieces flagged ``is_stop`` in the given vocabulary."""
    return collect_bounded(
        word_pieces.filter("is_stop").select("piece"), MAX_STOPWORDS, "stop words"
    )[0].to_pylist()


def english_stopwords() -> list[str]:
    """Return Spark's default English stop words, for datasets that do not provide their own."""
    return StopWordsRemover.loadDefaultStopWords("english")
