"""Text outputs in each job's line layout, written from small tables built here."""

from __future__ import annotations

from pathlib import Path

import pytest

from tessera.plans import catalog, films, matrices, payroll, points, reports, trips, words


def write_tables(folder: Path, spark, tables: dict[str, list[tuple[str, str]]]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, "path string, line string").write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def read_lines(folder: Path) -> list[str]:
    out = []
    for part in sorted(folder.glob("part-*")):
        out.extend(part.read_text().splitlines())
    return out


@pytest.fixture
def tables(spark, scratch):
    # Invented records for the test.
    return write_tables(scratch / "tables", spark, {
        "payroll_lines": [("staff/a.txt", r) for r in
                          ["1|HR|3500000|kim", "2|HR|3499999|lee", "3|IT|5000000|park", "4|IT|4200000|choi",
                           "5|OPS|4200000|jung", "3|IT|5000000|park", "8|HR|abc|x"]],
        "trip_lines": [("trips/t.csv", r) for r in
                       ["region,date,vehicles,trips", "B1,1/1/2015,190,1132", "B1,1/8/2015,10,68", "B2,1/5/2015,7,30"]],
        "film_lines": [("movies/m.dat", "1::Alpha (1995)::Animation|Fantasy"), ("movies/m.dat", "3::Gamma (1997)::Fantasy"),
                       ("movies/m.dat", "4::Delta (1998)::Fantasy"), ("ratings/r.dat", "10::1::5::0"),
                       ("ratings/r.dat", "11::1::4::0"), ("ratings/r.dat", "12::1::4::0"), ("ratings/r.dat", "13::1::4::0"),
                       ("ratings/r.dat", "10::3::3::0"), ("ratings/r.dat", "11::3::4::0")],
        "catalog_lines": [("relation_a", "1|100|K1"), ("relation_a", "4|50|K9"), ("relation_b", "K1|ink, blue")],
        "matrix_lines": [("m/matrix_a", "0 0 1"), ("m/matrix_a", "0 1 2"), ("m/matrix_b", "0 0 5"), ("m/matrix_b", "1 0 7")],
        "text_lines": [("c/b.txt", "a b  a")],
        "point_lines": [("p/p.txt", r) for r in ["0 0", "1 2", "9 9", "10 13", "7"]],
    })


def test_salary_selection_text(spark, tables, scratch):
    out = scratch / "sel"
    payroll.write_salary_selection(payroll.salary_selection(spark, tables), str(out))
    assert sorted(read_lines(out)) == sorted(["1|3500000\t", "3|5000000\t", "3|5000000\t", "4|4200000\t", "5|4200000\t"])
    with pytest.raises(Exception):
        payroll.write_salary_selection(payroll.salary_selection(spark, tables), str(out))
    payroll.write_salary_selection(payroll.salary_selection(spark, tables), str(out), mode="overwrite")


def test_top_paid_employees_lowest_first(spark, tables, scratch):
    out = scratch / "top"
    payroll.write_top_paid_employees(payroll.top_paid_employees(spark, tables), str(out))
    assert read_lines(out) == ["5|OPS|4200000|jung", "4|IT|4200000|choi", "3|IT|5000000|park"]


def test_weekday_text_and_quarantine(spark, tables, scratch):
    trips.run_region_weekday_trips(spark, tables, str(scratch / "wk"), str(scratch / "rej"))
    assert sorted(read_lines(scratch / "wk")) == ["B1,THR\t1200,200", "B2,MON\t30,7"]
    rejected = spark.read.parquet(str(scratch / "rej")).collect()
    assert [r.line for r in rejected] == ["region,date,vehicles,trips"]


def test_top_fantasy_text(spark, tables, scratch):
    out = scratch / "fan"
    films.write_top_fantasy_movies(films.top_fantasy_movies(spark, tables), str(out))
    assert read_lines(out) == ["Delta (1998)\t0.0", "Gamma (1997)\t3.5", "Alpha (1995)\t4.3"]


def test_lookup_matrix_and_word_text(spark, tables, scratch):
    catalog.write_product_description_lookup(catalog.product_description_lookup(spark, tables), str(scratch / "lk"))
    assert sorted(read_lines(scratch / "lk")) == ["1\t100 ink, blue", "4\t50 "]
    matrices.write_matrix(matrices.matrix_product(spark, tables), str(scratch / "mx"))
    assert sorted(read_lines(scratch / "mx")) == ["0,0\t19"]
    words.write_word_count(words.word_count(spark, tables), str(scratch / "wc"))
    assert sorted(read_lines(scratch / "wc")) == ["(,1)", "(a,2)", "(b,1)"]


def test_text_reports(spark, tables, scratch):
    # Invented video records for the test.
    videos = [f"v{i}|u|10|{category}|200|1000|{rating}" for i, (category, rating) in
              enumerate([("Music", 4.5), ("Music", 4), ("Film & Animation", 3), (" pets", 5), ("News", 1)])]
    write_tables(scratch / "tables", spark, {"video_lines": [("v/c.txt", v) for v in videos]})
    folder = str(scratch / "reports")
    reports.publish_text_reports(spark, tables, folder)
    assert read_lines(scratch / "reports" / "top_categories") == ["Film & Animation\t3.0", "Music\t4.25", " pets\t5.0"]
    assert read_lines(scratch / "reports" / "ranked_products") == ["K1\t1\t1\t100", "K9\t1\t4\t50"]
    got = sorted((r.report, r.line, r.mean) for r in reports.read_text_reports(spark, folder).collect())
    assert got == [("genre_counts", "Animation\t1", None), ("genre_counts", "Fantasy\t3", None),
                   ("product_join", "(K1,(id : 1, price : 100, code : K1,code : K1, desc: ink, blue))", None),
                   ("top_categories", " pets", 5.0), ("top_categories", "Film & Animation", 3.0), ("top_categories", "Music", 4.25)]


def test_kmeans_round_folders(spark, tables, scratch):
    hist = points.kmeans_round_history(spark, tables)
    points.write_kmeans_rounds(hist, str(scratch / "km"))
    assert read_lines(scratch / "km" / "round-1") == ["1\t5.0 6.0"]
    assert read_lines(scratch / "km" / "round-3") == ["0\t0.5 1.0", "1\t9.5 11.0"]


def test_store_loaded_tables_and_runner(spark, tables, scratch):
    from tessera.plans.staging import store_loaded_tables
    from tessera.run import find_job

    # Invented video record and bitmap for the test.
    spark.createDataFrame([("v/c.txt", "v1|u1|10|Music|200|1000|4.5")], "path string, line string") \
        .write.parquet(f"{tables}/video_lines.parquet")
    bitmap = ("1" + "0" * 31 + "\n") * 32
    spark.createDataFrame([("trainingDigits/7_0.txt", bitmap), ("testDigits/x.txt", bitmap)],
                          "path string, content string").write.parquet(f"{tables}/digit_files.parquet")
    names = store_loaded_tables(spark, tables, str(scratch / "stored"))
    assert "ratings" in names
    assert spark.read.parquet(str(scratch / "stored" / "employees")).count() == 6
    assert spark.read.parquet(str(scratch / "stored" / "employees_rejected")).count() == 1
    assert spark.read.parquet(str(scratch / "stored" / "digit_bitmaps")).count() == 1
    assert find_job("top_fantasy_movies").__name__ == "top_fantasy_movies"


def test_read_records_from_text_files(spark, scratch):
    from tessera.sources.records import read_records

    folder = scratch / "staff"
    folder.mkdir()
    (folder / "a.txt").write_text("1|HR|3500000\n2|IT|x\n")
    p = read_records(spark, str(folder), [("emp_id", "bigint"), ("dept_id", "string"), ("salary", "bigint")], "|")
    assert [(r.path, r.emp_id, r.salary) for r in p.accepted.collect()] == [("a.txt", 1, 3500000)]
    assert p.rejected.count() == 1


def test_text_jobs_end_to_end(spark, tables, scratch):
    from tessera.plans.jobs import run_text_job

    run_text_job(spark, "salary_selection", tables, str(scratch / "sel"), str(scratch / "q"))
    assert len(read_lines(scratch / "sel")) == 5
    assert spark.read.parquet(str(scratch / "q" / "employees")).count() == 1
    run_text_job(spark, "matrix_product", tables, str(scratch / "mx"))
    assert read_lines(scratch / "mx") == ["0,0\t19"]
    with pytest.raises(KeyError):
        run_text_job(spark, "no_such_job", tables, str(scratch / "x"))


def test_import_text_folder(spark, scratch):
    from tessera.plans.tables import import_text_folder
    from tessera.plans.words import word_count

    src = scratch / "corpus"
    (src / "books").mkdir(parents=True)
    (src / "books" / "b.txt").write_text("a b  a\n")
    import_text_folder(spark, str(src), str(scratch / "tables"), "text_lines")
    assert sorted(map(tuple, word_count(spark, str(scratch / "tables")).collect())) == [("", 1), ("a", 2), ("b", 1)]
