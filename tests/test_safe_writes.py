"""Deliveries that come again and batches that are half written. All lines are made up for the tests."""

from lines import line_table
from ratewise.plans import incremental as I
from ratewise.streaming import jobs as S


def test_a_repeated_delivery_replaces_itself(spark, tmp_path):
    path = str(tmp_path / "totals")
    totals = lambda: sorted(map(tuple, I.rating_totals(spark, path).collect()))
    assert totals() == []
    I.merge_rating_file(path, line_table(spark, ["1,7,4", "1,8,3"]), "first")
    I.merge_rating_file(path, line_table(spark, ["2,7,1"]), "second file/ä=1")
    assert totals() == [("7", 5.0, 2, 2.5), ("8", 3.0, 1, 3.0)]
    I.merge_rating_file(path, line_table(spark, ["2,7,1"]), "second file/ä=1")
    assert totals() == [("7", 5.0, 2, 2.5), ("8", 3.0, 1, 3.0)]
    I.merge_rating_file(path, line_table(spark, ["1,7,2"]), "first")  # a corrected file
    assert totals() == [("7", 3.0, 2, 1.5)]


def test_upserts_come_in_any_order(spark, tmp_path):
    users, movies = str(tmp_path / "users"), str(tmp_path / "movies")
    lines = spark.createDataFrame([(0, "1,F,30"), (1, "1,M,"), (2, "2,F,10"), (3, "1,F,x")], "line_id long, line string")
    catalog = spark.createDataFrame([(0, "1,Old,A"), (1, "2,Other,B"), (2, "1,New,C|D")], "line_id long, line string")
    for k in (3, 1, 0, 2, 1):
        I.upsert_users_batch(users, lines.where(f"line_id = {k}"), str(k))
        I.upsert_catalog_batch(movies, catalog.where(f"line_id = {k}"), str(k))
    assert sorted(map(tuple, I.user_table(spark, users).collect())) == [("1", "F", 30, "18-35"), ("2", "F", 10, "0-18")]
    assert sorted(map(tuple, I.catalog_table(spark, movies).collect())) == [("1", "New", ["C", "D"]), ("2", "Other", ["B"])]


def test_readers_pass_over_an_unfinished_batch(spark, tmp_path):
    out = str(tmp_path)
    for batch, n in ((0, 3), (1, 5)):
        spark.createDataFrame([("a", n)], "word string, n long").write.parquet(f"{out}/result/batch_id={batch}")
    assert [tuple(r) for r in S.word_frequencies_result(spark, out).collect()] == [("a", 5)]
    (tmp_path / "result" / "batch_id=1" / "_SUCCESS").unlink()  # as while the batch is being written
    assert [tuple(r) for r in S.word_frequencies_result(spark, out).collect()] == [("a", 3)]
