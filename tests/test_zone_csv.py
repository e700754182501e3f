from tripmart.sources.zone_csv import load_zone_csv, read_text_lines, zone_rejects, zones_from_lines

# Lookup lines made up for the test, covering the awkward cases of the real file.
LINES = [
    '"LocationID","Borough","Zone","service_zone"',
    '1,"EWR","Regional Airfield","EWR"',
    ' 41 , "Manhattan" ,  "Park Crossing"  , "Yellow Zone" ',
    '259,"Queens","Central Village, Terrace","Boro Zone"',
    '261,Manhattan,"Old Village",Yellow Zone',
    '264,"Unknown","N/A","N/A"',
    '"15O","Bronx","Typo Ridge","Boro Zone"',
    '201,"Brooklyn","Short Line"',
    '202,"Brooklyn","Long Line","Boro Zone","extra"',
    '264,"Unknown","N/A","N/A"',
    "",
]


def lines_df(spark):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(LINES)], "line_no bigint, line string")


def test_positional_load_trims_unquotes_and_keeps_labels(spark):
    rows = {(r.zone_id, r.borough, r.zone_name, r.service_zone) for r in zones_from_lines(lines_df(spark)).collect()}
    assert (41, "Manhattan", "Park Crossing", "Yellow Zone") in rows
    assert (259, "Queens", "Central Village, Terrace", "Boro Zone") in rows
    assert (261, "Manhattan", "Old Village", "Yellow Zone") in rows
    assert (264, "Unknown", "N/A", "N/A") in rows
    assert zones_from_lines(lines_df(spark)).count() == 6


def test_rejects_name_the_reason(spark):
    got = {(r.line_no, r.reason) for r in zone_rejects(lines_df(spark)).collect()}
    assert got == {(7, "bad_value"), (8, "field_count"), (9, "field_count")}


def test_file_lines_are_numbered_in_order(spark, tmp):
    path = f"{tmp}/zones.csv"
    with open(path, "w") as fh:
        fh.write("\n".join(LINES))
    numbered = read_text_lines(spark, path).orderBy("line_no").collect()
    assert [r.line for r in numbered] == LINES[:-1]
    assert [r.line_no for r in numbered] == list(range(1, len(LINES)))
    assert load_zone_csv(spark, path).count() == 6
