"""Raw feed files read back into the rows they were written from."""

import os
import tempfile

from pyspark.sql import types as T

from flightpulse.sources.files import header_name, read_deltas, read_table


def test_header_names_treat_spaces_like_underscores():
    assert header_name(" Tickets purchased ") == "Tickets_purchased"
    assert header_name("orig_country") == "orig_country"


def test_csv_round_trip_keeps_na_as_a_code(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up country rows for the test; NA is a real two-letter code.
    with open(os.path.join(folder, "countries.csv"), "w") as f:
        f.write("code_2,country\nNA,Namibia\nDE,Germany\n,Nowhere\n")
    schema = T.StructType([T.StructField("code_2", T.StringType()), T.StructField("country", T.StringType())])
    rows = sorted(((r["code_2"], r["country"]) for r in read_table(spark, folder, schema).collect()), key=lambda r: r[1])
    assert rows == [("DE", "Germany"), ("NA", "Namibia"), (None, "Nowhere")]


def test_delta_files_carry_their_names_and_skip_other_files(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    # Made-up delta files for the test.
    with open(os.path.join(folder, "Tickets_purchased_20200105.tsv"), "w") as f:
        f.write("country of sale\tpax\nDE\t3\n")
    with open(os.path.join(folder, "Tickets_purchased_20200112.tsv"), "w") as f:
        f.write("country_of_sale\tpax\nNA\t5\n")
    with open(os.path.join(folder, "other.tsv"), "w") as f:
        f.write("country_of_sale\tpax\nXX\t9\n")
    schema = T.StructType([T.StructField("country of sale", T.StringType()), T.StructField("pax", T.LongType())])
    rows = sorted(tuple(r) for r in read_deltas(spark, folder, schema).collect())
    assert rows == [("DE", 3, "Tickets_purchased_20200105.tsv"), ("NA", 5, "Tickets_purchased_20200112.tsv")]


def test_folder_files_are_read_by_their_own_headers(spark):
    from flightpulse.sources.files import read_folder

    folder = tempfile.mkdtemp(prefix="folder-")
    # Made-up search files for the test: two header layouts, an alias and a skipped backfill.
    with open(os.path.join(folder, "searches_202001_01.csv"), "w") as f:
        f.write("pos,request_origin,number_of_requests\nNA,LHR,3\nDE,,4\n")
    with open(os.path.join(folder, "searches_202001_02.csv"), "w") as f:
        f.write("number_of_request,pos,request_origin\n7,FR,CDG\n")
    with open(os.path.join(folder, "historical_backfill.csv"), "w") as f:
        f.write("pos,request_origin,number_of_requests\nXX,XXX,99\n")
    out = read_folder(spark, folder, exclude=("historical_backfill.csv",), aliases={"number_of_request": "number_of_requests"})
    rows = sorted((r["source_file"], r["pos"], r["request_origin"], r["number_of_requests"]) for r in out.collect())
    assert rows == [
        ("searches_202001_01.csv", "DE", None, "4"),
        ("searches_202001_01.csv", "NA", "LHR", "3"),
        ("searches_202001_02.csv", "FR", "CDG", "7"),
    ]


def test_deltas_with_reordered_headers_and_spaces_in_names(spark, tmp_path):
    """Made-up delta files: each is read by its own header, whatever its name holds."""
    from pyspark.sql import types as T

    from flightpulse.sources.files import read_deltas

    (tmp_path / "Tickets_purchased_20200101.tsv").write_text("Orig Country\tDest Country\tPax\nFrance\tSpain\t1\n")
    (tmp_path / "Tickets_purchased 2020+02.tsv").write_text("Pax\tDest_Country\tOrig_Country\n2\tItaly\tMalta\n")
    schema = T.StructType().add("Orig_Country", "string").add("Dest_Country", "string").add("Pax", "long")
    got = sorted(tuple(r) for r in read_deltas(spark, str(tmp_path), schema).collect())
    assert got == [
        ("France", "Spain", 1, "Tickets_purchased_20200101.tsv"),
        ("Malta", "Italy", 2, "Tickets_purchased 2020+02.tsv"),
    ]
