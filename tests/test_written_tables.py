"""Merges write whole tables that the next load can start from."""

from pyspark.sql import functions as F

from hirelake.operators import ingest
from hirelake.operators.members import user_address_update_frames, userstack_apply_frames
from hirelake.sources.tables import Tables


def test_member_changes_write_every_column(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    members = t.members
    user = members.filter("size(stack_ids) > 1").first()
    changes = spark.createDataFrame([(user.user_id, user.stack_ids[0], "remove"), (user.user_id, 3, "add")],
                                    "user_id bigint, stack_id bigint, op string")
    out = userstack_apply_frames(spark, members, changes, t.tag_terms, str(tmp_path / "stacks"))
    want = sorted({*user.stack_ids, 3} - {user.stack_ids[0]})
    assert out.filter(F.col("user_id") == user.user_id).first().stack_ids == want
    table = spark.read.parquet(str(tmp_path / "stacks"))
    assert table.columns == members.columns and table.count() == members.count()

    place = t.geo_places.filter("latitude is not null").first()
    moves = spark.createDataFrame([(user.user_id, place.address), (-1, place.address), (user.user_id, "nowhere")],
                                  "user_id bigint, address string")
    rows = user_address_update_frames(spark, members, moves, t.geo_places, str(tmp_path / "moves")).collect()
    moved = next(r for r in rows if r.user_id == user.user_id)
    assert (moved.longitude, moved.latitude, moved.rejected) == (place.longitude, place.latitude, False)
    assert [r.user_id for r in rows if r.rejected] == [-1] and len(rows) == members.count() + 1
    assert spark.read.parquet(str(tmp_path / "moves" / "members")).columns == members.columns


def test_quarantine_is_written(spark, sf001, tmp_path):
    out = ingest.feed_quarantine(spark, sf001, str(tmp_path / "rejected"))
    assert out.count() == spark.read.parquet(str(tmp_path / "rejected")).count() > 0
