"""Jobs over CSV lines and real files: their side tables, line ends and cuts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from linkrank.plans import csv_graph
from linkrank.sources import flight_files as ff
from linkrank.sources.tables import read_table
from tests.sql_compare import same_rows


def quarantined(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("file", "line_no", "reason").collect())


def rejected(lines):
    return sorted(tuple(r) for r in ff.rejected_lines(lines).select("file", "line_no", "reason").collect())


def test_invalid_lines_of_a_month_are_set_aside(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    csv_graph.csv_edges_int(spark, data, out_dir=f"{scratch_dir}/run")
    want = rejected(ff.in_folder(read_table(spark, data, "flight_lines"), csv_graph.MONTH))
    assert want and quarantined(spark, f"{scratch_dir}/run/quarantine") == want


def test_all_months_equal_single_months(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    ranks = csv_graph.csv_month_ranks_all_months(spark, data, out_dir=f"{scratch_dir}/run")
    assert ranks.columns == ["month", "id", "rank", "iterations"]
    assert ranks.select("month").distinct().count() == 12
    one = csv_graph.csv_month_ranks_converged(spark, data)
    ok, why = same_rows(ranks.where(f"month = '{csv_graph.MONTH}'").select("id", "rank", "iterations").collect(), one.select("id", "rank", "iterations").collect())
    assert ok, why
    assert quarantined(spark, f"{scratch_dir}/run/quarantine") == rejected(read_table(spark, data, "flight_lines"))
    trace = spark.read.parquet(f"{scratch_dir}/run/trace")
    assert trace.where("unconverged > 0").groupBy("month").count().count() > 0
    steps = {r["month"]: r["iterations"] for r in ranks.select("month", "iterations").distinct().collect()}
    assert {r["month"]: r["last"] for r in trace.groupBy("month").agg({"step": "max"}).toDF("month", "last").collect()} == steps


# Made-up files: header copies, blank and invalid lines, and first lines that are blank or valid data.
FILES = {
    "2030-01/a.csv": (["date,carrier,no,from,to"] + [f"d,c,{i},{i % 7},{i % 5},x" for i in range(400)] + ["", "date,carrier,no,from,to", "d,c,1,NA,3"], "\n"),
    "2030-01/b.csv": (["", "d,c,1, 01 ,2", "d,c,1,1"] + ["d,c,1,1,2"] * 300, "\r\n"),
    "2030-02/a.csv": (["d,c,1,8,9"] * 200, "\r"),
    "2030-03/empty.csv": ([], "\n"),
}


@pytest.mark.parametrize("cut", ["64", "1000", "128m"])
def test_no_line_is_lost_or_doubled(spark, scratch_dir, cut):
    want = Counter()
    for name, (lines, end) in FILES.items():
        path = os.path.join(scratch_dir, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + end for line in lines))
        for line in lines[1:]:
            fields = [f.strip() for f in line.split(",")]
            if len(fields) >= 5 and fields[3].isdigit() and fields[4].isdigit():
                want[name[:7], int(fields[3]), int(fields[4])] += 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", cut)
    try:
        links = csv_graph.monthly_links(spark, f"{scratch_dir}/in", out_dir=f"{scratch_dir}/run").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r["month"], r["src"], r["dst"]): r["edges"] for r in links} == want
    out = Counter()
    for (month, src, _), n in want.items():
        out[month, src] += n
    assert all(r["out_degree"] == out[r["month"], r["src"]] for r in links)
    reasons = Counter(r["reason"] for r in spark.read.parquet(f"{scratch_dir}/run/quarantine").collect())
    assert reasons == {"bad_src": 2, "short": 1}


def test_lines_are_kept_in_place_while_first_lines_are_dropped(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in/2030-01")
    for name, text in {"a": "first\nd,c,1,2,3\n\nd,c\n", "b": "d,c,1,2,3", "c": "\nd,c,1,4,5\n"}.items():
        with open(f"{scratch_dir}/in/2030-01/{name}.csv", "w", encoding="utf-8") as out:
            out.write(text)
    lines = ff.stage_text_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/lines")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Aggregate" not in plan
    got = sorted((r["file"][-5], r["src"], r["dst"], r["reason"]) for r in lines.fillna(0).collect())
    assert got == [("a", 0, 0, "short"), ("a", 2, 3, None), ("c", 4, 5, None)]


def test_month_is_the_folder_of_the_file(spark):
    files = ["/data/2030-01/a.csv", "2030-02/b.csv", "2030-03/", "c.csv", "/d.csv", "2030-04//e.csv", "", None]
    months = ff.with_month(spark.createDataFrame([(f,) for f in files], "file string"))
    assert [r["month"] for r in months.collect()] == ["2030-01", "2030-02", "2030-03", "", "", "", "", None]
    # a pattern for the end of a path is tried from each of its letters
    assert "regexp" not in months._jdf.queryExecution().optimizedPlan().toString()
