"""Classify records by topic from their payloads when several topics share one flat folder.

Matching against the log works only for records that it still retains. A naive Bayes model of
each topic's words and punctuation can also label the rest. It is trained on odd offsets, and
even offsets are held out for evaluation.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from logcellar.frames import collect_metadata, create_lookup_df, save_table
from logcellar.functions.text import decode_utf8, flat_text, trim_whitespace
from logcellar.operators.flat_audit import FLAT_ROW_COLUMNS, folder_topics
from logcellar.sources import flat_format

N_FEATURES = 1 << 16
"""Terms are hashed into this many features, which fixes the model's size per topic."""

_SMOOTHING = 0.01
_TERM_PATTERN = r"[\p{L}\p{M}]++|\S"

SharedFolders = dict[str, list[str]]


class TopicSeparationResult(NamedTuple):
    predictions: DataFrame
    accuracy: DataFrame


@dataclass(frozen=True)
class TopicClassifier:
    """A payload classifier for `topics`. `model` is None if there was no training data."""

    topics: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(cls, log: DataFrame) -> TopicClassifier:
        """Train on the log's non-null values, with one class per topic."""
        examples = log.filter(col("value").isNotNull())
        topic_rows = collect_metadata(examples.select("topic").distinct(), "topics")
        topics = sorted(row.topic for row in topic_rows)
        if not topics:
            return cls(topics, None)
        label = (array_position(lit(topics), col("topic")) - 1).cast("double")
        # Declaring the number of classes saves the estimator a pass to count them.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(topics)}}
        labelled = examples.select(
            trim_whitespace(decode_utf8(col("value"))).alias("value"),
            label.alias("label", metadata=label_metadata),
        )
        estimator = NaiveBayes(
            smoothing=_SMOOTHING, probabilityCol="", predictionCol=""
        )
        return cls(topics, estimator.fit(_with_features(labelled)))

    def label(self, df: DataFrame, candidates_column: str) -> DataFrame:
        """Add `predicted_topic`: the most likely topic for `value` in the `candidates_column` array."""
        fallback_topic = array_max(candidates_column)
        if self.model is None:
            return df.withColumn("predicted_topic", fallback_topic)
        scores = vector_to_array(col("rawPrediction")).alias("score")
        topic_scores = arrays_zip(scores, lit(self.topics).alias("topic"))
        candidate_scores = F.filter(
            topic_scores,
            lambda entry: array_contains(candidates_column, entry["topic"]),
        )
        prediction = coalesce(
            array_max(candidate_scores)["topic"], fallback_topic
        ).alias("predicted_topic")
        return self.model.transform(_with_features(df)).select(*df.columns, prediction)


def find_shared_folders(jobs: DataFrame) -> SharedFolders:
    """Map each folder that jobs write multiple topics to, to the list of those topics."""
    topics_by_folder = defaultdict(list)
    for folder, topic in sorted(collect_metadata(folder_topics(jobs), "jobs")):
        topics_by_folder[folder].append(topic)
    return {
        folder: topics for folder, topics in topics_by_folder.items() if len(topics) > 1
    }


def separate_topics(
    files: DataFrame, jobs: DataFrame, log: DataFrame, target: str
) -> TopicSeparationResult:
    """Write the `predictions` and `accuracy` tables under `target`, and return them."""
    shared_folders = find_shared_folders(jobs)
    predictions = save_table(
        predict_topics(files, shared_folders, log), f"{target}/predictions"
    )
    accuracy = save_table(
        held_out_accuracy(predictions, shared_folders, log), f"{target}/accuracy"
    )
    return TopicSeparationResult(predictions, accuracy)


def predict_topics(
    files: DataFrame, shared_folders: SharedFolders, log: DataFrame
) -> DataFrame:
    """Return each distinct row of the shared folders with its `predicted_topic`."""
    classifier = TopicClassifier.train(
        _filter_shared_topics(log, shared_folders).filter(~_is_held_out())
    )
    records = flat_format.parse_records(
        files.filter(col("folder").isin(list(shared_folders))), "folder"
    )
    candidates = create_lookup_df(
        log.sparkSession, shared_folders.items(), "folder STRING, topics ARRAY<STRING>"
    )
    unlabelled = (
        records.select(*FLAT_ROW_COLUMNS).distinct().dropna().join(candidates, "folder")
    )
    return classifier.label(unlabelled, "topics").drop("topics")


def held_out_accuracy(
    predictions: DataFrame, shared_folders: SharedFolders, log: DataFrame
) -> DataFrame:
    """Compute accuracy per folder on held-out rows that match exactly one of its topics in the log."""
    pairs = [
        (folder, topic) for folder, topics in shared_folders.items() for topic in topics
    ]
    matches = (
        _filter_shared_topics(log, shared_folders)
        .filter(_is_held_out())
        .join(
            create_lookup_df(log.sparkSession, pairs, "folder STRING, topic STRING"),
            "topic",
        )
        .select("folder", "offset", flat_text(col("value")).alias("value"), "topic")
        .groupBy(*FLAT_ROW_COLUMNS)
        .agg(F.min("topic").alias("topic"), F.max("topic").alias("other"))
    )
    return (
        predictions.join(matches.filter(col("topic") == col("other")), FLAT_ROW_COLUMNS)
        .groupBy("folder")
        .agg(
            count("*").alias("n_tested"),
            count_if(col("predicted_topic") == col("topic")).alias("n_right"),
        )
        .withColumn("accuracy", col("n_right") / col("n_tested"))
    )


def _filter_shared_topics(log: DataFrame, shared_folders: SharedFolders) -> DataFrame:
    return log.filter(col("topic").isin(sorted(set().union(*shared_folders.values()))))


def _is_held_out() -> Column:
    return col("offset").bitwiseAND(1) == 0


def _with_features(df: DataFrame) -> DataFrame:
    """Hash all words and symbols in each value into binary features, normalizing numbers to 0."""
    terms = regexp_extract_all(
        regexp_replace("value", r"\d++", "0"), lit(_TERM_PATTERN), 0
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms))
