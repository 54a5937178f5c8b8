import csv

from pyspark.sql import functions as F

from flightspark.functions.csvline import split_csv_line


def python_fields(line):
    text = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([text]), []) if text else []


def test_split_matches_python_csv(spark):
    lines = [
        'a,"b,c",,"",d',
        'x,"he said ""hi""",y\r',
        "",
        ",a",
        "a,",
        '"unterminated,quote',
        '"ab"cd,e',
        "ünïcödé, ,z",
        '1,"' + "long " * 2000 + '",3',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [list(r.f) for r in df.select(split_csv_line(F.col("line")).alias("f")).collect()]
    assert got == [python_fields(s) for s in lines]


def test_split_matches_python_csv_on_airport_file(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/airport_lines.parquet")
    rows = df.select("line", split_csv_line(F.col("line")).alias("f")).collect()
    assert rows
    for r in rows:
        assert list(r.f) == python_fields(r.line)
