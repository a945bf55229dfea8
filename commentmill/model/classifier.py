"""Score raw text in a single Spark stage, without a shuffle."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size

from commentmill.functions.scores import FLAG_THRESHOLD, flag, sigmoid
from commentmill.functions.wordpiece import WordPiece
from commentmill.model.encoders import Encoder, first_token_features
from commentmill.model.head import logit
from commentmill.model.tensors import Tensors
from commentmill.operators.tokens import tokenize
from commentmill.schemas import TOKEN_COLUMNS


def require_compatible(tokenizer: WordPiece, encoder: Encoder) -> None:
    """Raise ``ValueError`` if the tokenizer's vocabulary or maximum length exceeds the encoder's."""
    if (
        tokenizer.highest_id >= encoder.vocabulary_size
        or tokenizer.max_length > encoder.max_length
    ):
        raise ValueError(
            "the tokenizer's vocabulary or length limit exceeds the encoder's"
        )


@dataclass(frozen=True, eq=False)
class Classifier:
    """A tokenizer, an encoder and a head, broadcast once and reused across micro-batches."""

    spark: SparkSession
    tokenizer: WordPiece
    encoder: Encoder
    head: Tensors
    threshold: float = FLAG_THRESHOLD

    def __post_init__(self) -> None:
        require_compatible(self.tokenizer, self.encoder)

    @cached_property
    def _score(self) -> Column:
        return sigmoid(
            logit(self.spark, self.head, first_token_features(self.spark, self.encoder))
        )

    def score(self, comments: DataFrame, text_col: str = "comment_text") -> DataFrame:
        """Replace the text column with ``token_count``, ``score`` and ``flagged``."""
        return (
            tokenize(comments, self.tokenizer, text_col)
            .withColumns({"token_count": size("input_ids"), "score": self._score})
            .withColumn("flagged", flag(col("score"), self.threshold))
            .drop(*TOKEN_COLUMNS)
        )
