"""Data-quality checks find planted violations and report rather than fail."""

from __future__ import annotations

from golden import golden
from listing import file_row, listing

from wicketline import jobs
from wicketline.operators import quality
from wicketline.operators.quality import ForeignKey, Width
from wicketline.plans import build
from wicketline.plans.build import Layout, read


def test_planted_violations(spark):
    people = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "id bigint, name string")
    teams = spark.createDataFrame([(1,)], "id bigint")
    nulls = {(r.column_name, r.null_count) for r in quality.check_not_null({"people": (people, ["id", "name"])}).collect()}
    assert nulls == {("id", 1), ("name", 1)}
    pk = quality.check_primary_key({"people": (people, "id")}).first()
    assert (pk.duplicate_values, pk.duplicate_rows, pk.null_rows) == (1, 2, 1)
    fk = quality.check_foreign_key({"people": people, "teams": teams}, [ForeignKey("people", "id", "teams", "id")]).first()
    assert fk.orphan_rows == 1  # id 2; the NULL id is not an orphan
    scores = spark.createDataFrame([(999, "Sun"), (1000, "Sunday"), (None, None)], "score bigint, day string")
    widths = {
        r.column_name: r.too_wide
        for r in quality.check_column_width(
            {"s": scores}, [Width("s", "score", 3, "digits"), Width("s", "day", 3, "chars")]
        ).collect()
    }
    assert widths == {"score": 1, "day": 1}


def test_resent_match_and_referee_orphans(spark, tmp_path):
    doc = golden()
    files = listing(spark, [file_row("a.json", doc), file_row("b.json", doc)])
    build.full_build(spark, files, str(tmp_path))
    tables = {t: read(spark, Layout(str(tmp_path)), t) for t in build.BUILD_ORDER}
    pk = {r.table_name: r for r in quality.check_primary_key({t: (tables[t], c) for t, c in jobs.PRIMARY_KEYS.items()}).collect()}
    assert pk["match_detail_clean"].duplicate_rows == 2
    assert pk["match_fact"].duplicate_rows == 0
    fk = {(r.child_table, r.child_column): r.orphan_rows for r in quality.check_foreign_key(tables, jobs.FOREIGN_KEYS).collect()}
    assert fk[("match_fact", "referee_id")] == 1
    assert fk[("delivery_fact", "match_id")] == 0
