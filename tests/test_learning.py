"""Tests for topic classification and payload format inference. All messages are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from logcellar import Tables
from logcellar.operators import payload_formats, topic_classifier
from logcellar.plans import flat, payloads
from logcellar.plans.sql import WITH_VIEWS
from tests.building import flat_files, make_record, make_archive_row, table
from tests.comparing import assert_rows, to_row_multiset, run_sql

SHARED_ROWS_WITH_TRUE_TOPIC = f"""{WITH_VIEWS},
shared AS (SELECT folder FROM routes GROUP BY ALL HAVING count(topic) > 1),
held_out AS (
    SELECT folder, "offset", flat_text AS value, min(topic) AS topic
    FROM records JOIN routes USING (topic) WHERE "offset" % 2 = 0
    GROUP BY ALL HAVING count(DISTINCT topic) = 1)
SELECT DISTINCT folder, "offset", value, topic
FROM flat_records JOIN shared USING (folder) LEFT JOIN held_out USING (folder, "offset", value)
WHERE "offset" IS NOT NULL AND value IS NOT NULL
"""


def test_classifier_predicts_true_topic_for_held_out_rows(spark, sample_tables):
    shared_rows = to_row_multiset(run_sql(SHARED_ROWS_WITH_TRUE_TOPIC, sample_tables))
    true_topics = {row[:3]: row[3] for row in shared_rows}
    predictions = list(
        to_row_multiset(flat.flat_topic_classifier(spark, sample_tables)).elements()
    )
    assert sorted(row[:3] for row in predictions) == sorted(true_topics)

    is_correct = [
        true_topics[row[:3]] == row[3] for row in predictions if true_topics[row[:3]]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
    accuracy_df = flat.flat_topic_accuracy(spark, sample_tables)
    assert_rows(
        accuracy_df.select(F.sum("n_tested"), F.sum("n_right")),
        [(len(is_correct), sum(is_correct))],
    )


def predict(spark, log, topics, content):
    files_df = flat_files(spark, {"f/a.csv": content, "unshared/a.csv": "0,x\n"})
    log = table(spark, "topic_records", log)
    predictions_df = topic_classifier.predict_topics(files_df, {"f": topics}, log)
    return predictions_df.select("offset", "predicted_topic")


def test_classifier_trains_only_on_odd_offsets_of_folder_topics(spark):
    log = [
        make_record(1, "door|12|1", topic="doors"),
        make_record(1, "a quiet room", topic="notes"),
    ]
    log += [make_record(2 * n, "door|12|1", topic="notes") for n in range(20)]
    log += [
        make_record(2 * n + 1, "a quiet room", topic="elsewhere") for n in range(20)
    ]
    content = "0,door|7|0\n1,quiet please\n2,\nbad,x\n"
    predictions_df = predict(spark, log, ["doors", "notes", "silent"], content)
    assert_rows(predictions_df, [(0, "doors"), (1, "notes")])


def test_classifier_labels_rows_with_little_or_no_training_data(spark):
    assert_rows(predict(spark, [], ["a", "b"], "0,x\n"), [(0, "b")])
    assert_rows(
        predict(spark, [make_record(1, topic="a")], ["a", "b"], "0,x\n"), [(0, "a")]
    )


def test_flags_format_changes_and_misrouted_payloads(spark):
    rng = Random(5)

    def make_sentence():
        return (
            " ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(6)) + "."
        )

    payload_factories = {
        "rates": lambda: f'{{"room":{rng.randint(1, 999)},"lodge":"{make_sentence()}"}}',
        "doors": lambda: f"door|{rng.randint(1, 999)}|1",
        "notes": make_sentence,
    }
    rows = [
        make_archive_row(n, factory(), topic=topic)
        for topic, factory in payload_factories.items()
        for n in range(10, 400)
    ]
    rows += [
        make_archive_row(0, '{"suite":5,"lodge":"x"}', topic="rates"),
        make_archive_row(1, "door|5|0", topic="rates"),
        make_archive_row(2, "door|5", topic="doors"),
        make_archive_row(3, " ", topic="notes"),
    ]
    archive_df = table(spark, "archive_rows", rows)

    formats_df = payload_formats.infer_formats(archive_df)
    assert_rows(
        formats_df.select("topic", "kind", "format", "n_rows"),
        [
            ("rates", "template", '{"room":#,"lodge":"*"}', 390),
            ("doors", "template", "door|#|#", 390),
            ("notes", "outline", "*", 390),
        ],
    )
    flagged_df = payload_formats.match_formats(archive_df, formats_df).filter(
        "status <> 'fits'"
    )
    assert_rows(
        flagged_df.select("offset", "status", "likely_topic"),
        [
            (0, "unknown", None),
            (1, "misrouted", "doors"),
            (2, "unknown", None),
            (3, "empty", None),
        ],
    )


@pytest.mark.parametrize("n_misrouted", [50, 300])
def test_high_volume_anomalies_are_not_inferred_as_valid_formats(spark, n_misrouted):
    def make_payload(offset):
        if 100 <= offset < 100 + n_misrouted:
            return f"door|{offset}|1"
        return f"van={offset}" if offset < 700 else f'{{"van":{offset}}}'

    rows = [
        make_archive_row(offset, make_payload(offset), topic="vans")
        for offset in range(1000)
    ]
    rows += [
        make_archive_row(n, "alive" if n % 4 else f"door|{n}|0", topic="doors")
        for n in range(160)
    ]
    archive_df = table(spark, "archive_rows", rows)
    matched_df = payload_formats.match_formats(
        archive_df, payload_formats.infer_formats(archive_df)
    )
    flagged_df = matched_df.filter("status <> 'fits'")
    assert_rows(
        flagged_df.groupBy(
            "topic", "status", "likely_topic", "first_offset", "last_offset"
        ).count(),
        [
            ("vans", "misrouted", "doors", 100, 99 + n_misrouted, n_misrouted),
            ("vans", "changed", None, 700, 999, 300),
        ],
    )


def test_detects_anomalies_in_sample_annex(spark, sample_tables):
    matched_df = payloads.payload_format_discovery(spark, sample_tables)
    flagged_df = matched_df.filter("status IN ('changed', 'misrouted')")
    assert_rows(
        flagged_df.select("topic", "status", "likely_topic").distinct(),
        [
            ("linen_counts", "changed", None),
            ("meter_reads", "changed", None),
            ("linen_counts", "misrouted", "door_swipes"),
            ("meter_reads", "misrouted", "rate_updates"),
            ("shuttle_pings", "misrouted", "locker_events"),
        ],
    )


def test_every_archived_row_is_matched_against_format_catalog(spark, tables):
    matched_df = payloads.payload_format_discovery(spark, tables)
    record_keys_df = Tables(spark, tables)["archive_rows"].drop("value")
    record_keys_df = record_keys_df.unionByName(
        Tables(spark, tables)["annex_rows"].drop("value"), True
    )
    assert_rows(
        matched_df.select(*record_keys_df.columns),
        to_row_multiset(record_keys_df).elements(),
    )

    catalog_df = payloads.payload_format_catalog(spark, tables).filter(
        "kind = 'template'"
    )
    match_counts_df = matched_df.groupBy("topic", "format_id", "status").count()
    templates = to_row_multiset(
        catalog_df.select("topic", "format_id", "status", "n_rows").distinct()
    )
    assert templates
    assert templates <= to_row_multiset(match_counts_df)
