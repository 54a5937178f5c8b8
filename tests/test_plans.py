"""Physical-plan properties that matter at scale."""

import re

from flightspark import entrypoints as E


def plan(df):
    """One line per physical operator; cached lookup tables are leaves."""
    root = df._jdf.queryExecution().executedPlan()
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.inputPlan()
    lines, todo = [], [root]
    while todo:
        node = todo.pop()
        lines.append(f"{node.nodeName()} {node.simpleString(400)}")
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return "\n".join(lines)


def test_correction_never_shuffles_flights_and_stays_in_the_jvm(spark, data_root):
    text = plan(E.tz_correct_flights(spark, f"{data_root}/sf0.001"))
    assert sum(line.startswith("BroadcastHashJoin") for line in text.splitlines()) == 4
    assert "SortMergeJoin" not in text and "Exchange hashpartitioning" not in text
    assert "RoundRobinPartitioning" not in text
    assert not re.search(r"EvalPython|MapInPandas|PythonUDF|FlatMapGroupsInPandas", text)


def scans(df):
    root = df._jdf.queryExecution().executedPlan()
    if root.nodeName() == "AdaptiveSparkPlan":
        root = root.inputPlan()
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if node.nodeName().startswith("Scan parquet"):
            found.append(node)
        children = node.children()
        todo.extend(children.apply(i) for i in range(children.size()))
    return found


def test_scan_reads_only_used_flight_columns(spark, data_root):
    (scan,) = scans(E.flight_table_scan(spark, f"{data_root}/sf0.001"))
    names = list(scan.requiredSchema().fieldNames())
    assert len(names) == 19 and "FL_NUM" not in names and "TAIL_NUM" not in names


def test_range_extract_prunes_flights_at_the_scan(spark, data_root):
    flight_scans = [n for n in scans(E.event_range_extract(spark, f"{data_root}/sf0.001"))
                    if "FL_DATE" in list(n.requiredSchema().fieldNames())]
    assert flight_scans
    pushed = " ".join(n.dataFilters().toList().mkString(";") for n in flight_scans)
    assert "FL_DATE" in pushed and "2015-04-25" in pushed and "2015-05-05" in pushed


def test_delay_statistics_aggregate_before_the_shuffle(spark, data_root):
    text = plan(E.airport_delay_stats(spark, f"{data_root}/sf0.001"))
    assert "partial_avg" in text and "partial_count" in text
    assert not re.search(r"EvalPython|MapInPandas|PythonUDF", text)


def test_kept_results_are_compressed_columns(spark):
    from flightspark.session import materialize

    rows = spark.range(1000).selectExpr("id", "named_struct('a', id, 'b', CAST(NULL AS string)) AS raw")
    kept = materialize(rows)
    assert kept.inputFiles() and all(name.endswith(".zstd.parquet") or name.endswith(".zst.parquet") for name in kept.inputFiles())
    assert kept.schema.names == rows.schema.names and sorted(kept.collect()) == sorted(rows.collect())
