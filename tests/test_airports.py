from flightspark.operators import airports as ap
from flightspark.plans.airport_dimension import build_airport_dimension
from flightspark.sources.airports import airport_csv_scan

import brute

HEADER = "AIRPORT_SEQ_ID,AIRPORT_ID,AIRPORT,DISPLAY_AIRPORT_NAME,DISPLAY_AIRPORT_CITY_NAME_FULL," \
         "AIRPORT_WAC_SEQ_ID2,AIRPORT_WAC,AIRPORT_COUNTRY_NAME,AIRPORT_COUNTRY_CODE_ISO,AIRPORT_STATE_NAME," \
         "AIRPORT_STATE_CODE,AIRPORT_STATE_FIPS,CITY_MARKET_SEQ_ID,CITY_MARKET_ID," \
         "DISPLAY_CITY_MARKET_NAME_FULL,CITY_MARKET_WAC_SEQ_ID2,CITY_MARKET_WAC,LAT_DEGREES,LAT_HEMISPHERE," \
         "LAT_MINUTES,LAT_SECONDS,LATITUDE,LON_DEGREES,LON_HEMISPHERE,LON_MINUTES,LON_SECONDS,LONGITUDE," \
         "UTC_LOCAL_TIME_VARIATION,AIRPORT_START_DATE,AIRPORT_THRU_DATE,AIRPORT_IS_CLOSED,AIRPORT_IS_LATEST"


def record(seq, name, city, country, lat, lon):
    """A made-up airport line with the 32 positional fields."""
    fields = [str(seq), str(seq // 100), '"ABC"', f'"{name}"', f'"{city}"', "101", "1", f'"{country}"', '"US"',
              '"Texas"', '"TX"', '"48"', "3000001", "30000", f'"{city}"', "101", "1", "30", '"N"', "0", "0",
              lat, "97", '"W"', "0", "0", lon, '"-0600"', "2000-01-01", "", "0", "1"]
    return ",".join(fields)


LINES = [
    (1, HEADER),
    (2, record(1000101, "Big Field", "Austin, TX", "United States", "30.5", "-97.5")),
    (3, record(1000102, 'The ""Old"" Field', "Austin, TX", "United States", "30.7", "-97.5") + "\r"),
    (4, record(1000201, "United States Memorial", "Lima, Peru", "Peru", "10.0", "-70.0")),
    (5, record(1000301, "Closed Strip", "Waco, TX", "United States", "", "-97.0")),
    (6, record(1000401, "Nan Field", "Waco, TX", "United States", "NaN", "-97.0")),
    (7, ""),
    (8, '1000501,10005,"SHT","Short line","Short, TX","United States"'),
    (9, HEADER),
    (10, record(1000101, "Big Field moved", "Austin, TX", "United States", "31.5", "-97.5")),
    (11, record(1000601, "Canada Field", "Toronto, ON", "Canada", "43.0", "-79.0")),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "line_no long, line string")


def test_csv_scan_fields(spark):
    rows = {r.line_no: r for r in airport_csv_scan(lines_df(spark)).collect()}
    assert len(rows) == len(LINES)
    assert rows[3].display_airport_name == 'The "Old" Field'
    assert rows[2].display_airport_city_name_full == "Austin, TX"
    assert rows[2].latitude == "30.5" and rows[2].longitude == "-97.5"
    assert rows[3].airport_is_latest == "1"
    assert rows[5].latitude == "" and rows[2].airport_thru_date == ""
    assert rows[7].airport_seq_id is None and rows[7].airport_is_latest is None
    assert rows[8].airport_wac_seq_id2 == "United States" and rows[8].airport_country_name is None
    assert rows[8].latitude is None


def test_filters(spark):
    df = lines_df(spark)
    assert sorted(r.line_no for r in ap.drop_header(df).collect()) == [2, 3, 4, 5, 6, 7, 8, 10, 11]
    assert sorted(r.line_no for r in ap.us_lines(df).collect()) == [2, 3, 4, 5, 6, 8, 10]
    coords = {r.line_no: (r.latitude, r.longitude) for r in ap.valid_coordinates(df).collect()}
    assert set(coords) == {2, 3, 4, 10, 11}
    assert coords[3] == (30.7, -97.5)
    assert sorted(r.line_no for r in ap.us_airports(df).collect()) == [2, 3, 4, 10]


def test_locations_keep_last_line(spark):
    got = {r.airport_seq_id: (r.latitude, r.longitude) for r in ap.airport_locations(lines_df(spark)).collect()}
    assert got == {1000101: (31.5, -97.5), 1000102: (30.7, -97.5), 1000201: (10.0, -70.0)}


def test_dimension_matches_brute_force(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        lines = spark.read.parquet(f"{data_root}/{folder}/airport_lines.parquet")
        polygons = spark.read.parquet(f"{data_root}/{folder}/zone_polygons.parquet")
        expected = brute.airport_dimension(
            [(r.line_no, r.line) for r in lines.collect()],
            [r.asDict(recursive=True) for r in polygons.collect()],
        )
        got = {r.airport_seq_id: (r.latitude, r.longitude, r.timezone)
               for r in build_airport_dimension(lines, polygons).collect()}
        assert got == expected
        assert any(v[2] is None for v in got.values())


def test_raw_text_source_numbers_lines_in_file_order(spark, scratch):
    from flightspark.sources.airports import read_airport_text

    folder = f"{scratch}/raw"
    spark.createDataFrame([(line,) for _, line in LINES], "value string").coalesce(1).write.text(folder)
    got = read_airport_text(spark, folder).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got] == [(n, line.rstrip("\r")) for n, line in LINES]
