"""Streaming jobs give the batch answer, also across a stop and restart."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from supportlens.operators.current import latest_version
from supportlens.plans.stream_jobs import stream_daily_channel_counts, stream_interactions_upsert
from supportlens.sources.tables import read_table
from supportlens.streaming.current_table import read_current_table, start_current_table, write_batch
from supportlens.streaming.daily_counts import day_closed, read_closed_days, read_daily_counts, start_daily_counts


def _split(source_file, folder, parts):
    table = pq.read_table(source_file)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(str(tuple(r)) for r in df.collect())


def test_upsert_survives_restart(spark, sf0001, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    parts = _split(f"{sf0001}/interactions.parquet", staged, 4)
    source = tmp_path / "source"
    source.mkdir()
    table, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    for p in parts[:2]:
        p.rename(source / p.name)
    start_current_table(spark, str(source), table, ckpt, max_files_per_trigger=1).awaitTermination()
    for p in parts[2:]:
        p.rename(source / p.name)
    start_current_table(spark, str(source), table, ckpt, max_files_per_trigger=1).awaitTermination()
    start_current_table(spark, str(source), table, ckpt).awaitTermination()
    expected = latest_version(read_table(spark, sf0001, "interactions"))
    assert _rows(read_current_table(spark, table)) == _rows(expected)


def test_a_batch_stopped_while_writing_is_replayed_without_loss(spark, sf0001, tmp_path):
    import shutil

    rows = read_table(spark, sf0001, "interactions")
    first, second = rows.where("interaction_id % 2 = 0"), rows.where("interaction_id % 2 = 1")
    table = str(tmp_path / "current")
    write_batch(first, table, "s-0")
    write_batch(second, table, "s-1")
    shutil.rmtree(f"{table}/batch=s-1")  # the state after the old attempt is gone and before the new one is there
    assert _rows(read_current_table(spark, table)) == _rows(latest_version(first))
    write_batch(second, table, "s-1")
    assert _rows(read_current_table(spark, table)) == _rows(latest_version(rows))


def test_a_single_batch_is_read_without_a_shuffle(spark, sf0001, tmp_path):
    rows, table = read_table(spark, sf0001, "interactions"), str(tmp_path / "current")
    write_batch(rows, table, "s-0")
    current = read_current_table(spark, table)
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
    assert _rows(current) == _rows(latest_version(rows))


def test_streams_read_a_file_and_a_folder_alike(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "interactions").repartition(3).write.parquet(str(tmp_path / "interactions.parquet"))
    for job in (stream_interactions_upsert, stream_daily_channel_counts):
        assert _rows(job(spark, str(tmp_path))) == _rows(job(spark, sf0001))


def test_upsert_keeps_newer_version_when_older_arrives_later(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "interactions")
    newest = latest_version(raw)
    source = tmp_path / "source"
    newest.write.parquet(str(source / "a"))
    older = raw.join(newest.select("interaction_id", F.col("loaded_at").alias("_l")), "interaction_id").where(
        F.col("loaded_at") < F.col("_l")
    ).drop("_l")
    table, ckpt = str(tmp_path / "current"), str(tmp_path / "ckpt")
    start_current_table(spark, str(source / "a"), table, ckpt + "a").awaitTermination()
    older.write.parquet(str(source / "b"))
    start_current_table(spark, str(source / "b"), table, ckpt + "b").awaitTermination()
    assert _rows(read_current_table(spark, table)) == _rows(newest)


def test_daily_counts_survive_restart(spark, sf0001, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    parts = _split(f"{sf0001}/interactions.parquet", staged, 3)
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    parts[0].rename(source / parts[0].name)
    start_daily_counts(spark, str(source), out, ckpt, max_files_per_trigger=1).awaitTermination()
    for p in parts[1:]:
        p.rename(source / p.name)
    start_daily_counts(spark, str(source), out, ckpt, max_files_per_trigger=1).awaitTermination()
    one_run_out, one_run_ckpt = str(tmp_path / "out1"), str(tmp_path / "ckpt1")
    start_daily_counts(spark, str(source), one_run_out, one_run_ckpt).awaitTermination()
    assert _rows(read_daily_counts(spark, out)) == _rows(read_daily_counts(spark, one_run_out))
    assert _rows(read_closed_days(spark, out)) == _rows(read_closed_days(spark, one_run_out))


def test_daily_table_holds_the_closed_days(spark, sf0001, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_daily_counts(spark, sf0001, out, ckpt, file_glob="interactions*.parquet", grace_hours=48).awaitTermination()
    seen = spark.read.parquet(f"{sf0001}/interactions.parquet").agg(F.max("loaded_at")).first()[0]
    everything = read_daily_counts(spark, out)
    closed = everything.where(day_closed(F.col("day"), seen, 48))
    assert _rows(read_closed_days(spark, out)) == _rows(closed)
    assert 0 < closed.count() <= everything.count()
