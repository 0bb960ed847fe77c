"""Column helpers and small utilities."""

from __future__ import annotations

import datetime as dt

from lakegmv import schemas as S
from lakegmv.functions.dates import distinct_sorted, snapshot_date_for, weekly, year_bounds
from lakegmv.functions.validation import exclusion_reason, gmv_eligible, reject_reason
from lakegmv.session import recommended_conf

D = dt.date


def test_run_calendar_and_stamp():
    runs = weekly(D(2020, 10, 4), D(2022, 9, 25))
    assert len(runs) == 104 and runs[0] == D(2020, 10, 4) and runs[-1] == D(2022, 9, 25)
    assert all(d.weekday() == 6 for d in runs)
    assert snapshot_date_for("2022-10-06") == D(2022, 10, 5)
    assert snapshot_date_for(D(2021, 1, 1)) == D(2020, 12, 31)
    assert distinct_sorted(["2021-01-03", D(2021, 1, 3), "2020-12-27"]) == [D(2020, 12, 27), D(2021, 1, 3)]
    assert year_bounds(2021) == (D(2021, 1, 1), D(2021, 12, 31))


def test_reject_reasons_follow_rule_order(spark):
    # Item rows made up for the test, one per rule.
    items = spark.createDataFrame(
        [(None, None), (1, None), (2, 0.0), (3, -1.0), (4, 5.0)], "prod_item_id bigint, purchase_value double")
    got = [r[0] for r in items.select(reject_reason(S.PRODUCT_ITEM)).collect()]
    assert got == ["prod_item_id_null", "purchase_value_null", "purchase_value_not_positive",
                   "purchase_value_not_positive", None]


def test_eligibility_and_exclusion_agree(spark):
    rows = [(D(2021, 1, 1), "APROVADA", "nacional"), (None, "APROVADA", "nacional"),
            (D(2021, 1, 1), "APROVADA ", "nacional"), (D(2021, 1, 1), None, "nacional"),
            (D(2021, 1, 1), "APROVADA", None)]
    df = spark.createDataFrame(rows, "release_date date, purchase_status string, subsidiary string")
    got = [(r[0], r[1]) for r in df.select(gmv_eligible(), exclusion_reason()).collect()]
    assert got == [(True, None), (False, "not_released"), (False, "status_not_approved"),
                   (False, "status_not_approved"), (False, "subsidiary_missing")]
    assert df.where(gmv_eligible().isNull()).count() == 0


def test_recommended_settings_size_shuffles_from_input():
    small = recommended_conf()
    assert small["spark.sql.adaptive.enabled"] == "true"
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    big = recommended_conf(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 << 20)


def test_checkpoint_folder_is_stable_for_the_session(spark):
    from lakegmv.session import CHECKPOINT_CONF, checkpoint_root, ensure_checkpoint_dir

    root = checkpoint_root(spark)
    ensure_checkpoint_dir(spark)
    assert checkpoint_root(spark) == root
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    assert configured is None or root == configured.rstrip("/")
