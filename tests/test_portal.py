from statlake.functions.html import page_facts
from statlake.operators import incremental as inc
from statlake.operators import portal as po
from statlake.plans.portal import failed_datasets, portal_tables

BASE = po.PORTAL_BASE

# Made-up portal pages for the tests.
LISTING = ('<ul><li class="dataset-item"><h2 class="dataset-heading"><a href="/dataset/d1">Flu / 2020</a></h2></li>'
           '<li class="dataset-item"><h2>no link</h2></li>'
           '<li class="dataset-item"><h2 class="dataset-heading"><a href="/dataset/d2">Flu 2020</a></h2></li>'
           '<li class="dataset-item"><h2 class="dataset-heading"><a href="https://x.example/d3">Outro &amp; mais</a>'
           '</h2></li></ul><ul><li class="page-item">1</li><li class="page-item">2</li></ul>')


def resource(i, label):
    return (f'<li class="resource-item"><a class="heading" href="/dataset/d1/resource/r{i}">Cases {i} '
            f'<span> {label} </span></a></li>')


DATASET = "<ul>" + "".join(resource(i, lab) for i, lab in enumerate(["PDF", "CSV", "ZIP CSV", "csv", "HTML"])) + "</ul>"


def file_page(link):
    return (f'<div class="row wrapper"><section><div><p><a href="{link}">f</a></p></div></section></div>'
            f'<div class="btn-group"><a href="https://files.example/b.csv">Baixar</a></div>')


def test_page_facts_listing():
    rows = page_facts("u", LISTING)
    items = [r for r in rows if r["kind"] == "dataset_item"]
    assert [r["pos"] for r in items] == [0, 1, 2, 3]
    assert items[1]["has_first_link"] is False
    assert items[3]["text"] == "Outro & mais"
    assert rows[0]["pager_items"] == 2


def test_portal_plan(spark):
    pages = [(f"{BASE}/organization/o?page=1", 1, LISTING), (f"{BASE}/dataset/d1", None, DATASET)]
    pages += [(f"{BASE}/dataset/d1/resource/r{i}", None, file_page(link))
              for i, link in [(1, "/f/a.csv"), (2, "/f/b.zip"), (3, "https://files.example/c d.csv")]]
    df = spark.createDataFrame(pages, "url string, page long, html string")
    p = portal_tables(df)
    names = {r["name"]: (r["url"], r["page"], r["item_pos"]) for r in p.deduped.collect()}
    assert names["Flu2020"] == (f"{BASE}/dataset/d1", 1, 0)
    assert names["Outro&mais"][0] == "https://x.example/d3"
    res = {r["res_pos"]: (r["name"], r["format"]) for r in p.resources.collect()}
    assert res[0] == ("Cases0PDF", "pdf") and res[2] == ("Cases2ZIPCSV", "zip csv")
    best = {r["dataset_name"]: (r["res_pos"], r["format"]) for r in po.best_resource(p.deduped, p.resources).collect()}
    assert best == {"Flu2020": (1, "csv")}
    files, failed = po.resolve_file_links(po.with_best_page(po.best_resource(p.deduped, p.resources), p.pages),
                                          p.resources, p.pages)
    got = sorted((r["file_name"], r["url"]) for r in files.collect())
    assert got == sorted([("Flu2020_Cases1CSV_fa.csv.csv", f"{BASE}/f/a.csv"),
                          ("Flu2020_Cases1CSV_fb.zip.csv", f"{BASE}/f/b.zip"),
                          ("Flu2020_Cases1CSV_https:files.examplecd.csv.csv", "https://files.example/c d.csv")])
    assert failed.count() == 0


def test_verify_datasets(spark):
    files = [("health", "20240101_000000", "D_a.csv", 1, None, None),
             ("health", "20240201_000000", "D_a.csv", 1, None, None),
             ("health", "20240201_000000", "D_b.json", 1, None, "in_progress"),
             ("health", "tmp_x", "E_a.json", 1, None, "complete"),
             ("health", "20240101_000000", "F_a.json", 1, None, None),
             ("health", "20240101_000000", "G_x_y.csv", 1, None, None)]
    landed = spark.createDataFrame(files, "source string, snapshot string, file_name string, n_bytes long, "
                                          "header array<string>, status string")
    names = spark.createDataFrame([(n,) for n in ["D", "E", "F", "G_x", "H"]], "name string")
    got = {r["dataset_name"]: (r["present"], r["snapshot"], r["n_files"]) for r in inc.verify(landed, names).collect()}
    assert got == {"D": (True, "20240101_000000", 1), "E": (True, "tmp_x", 1), "F": (False, None, 0),
                   "G_x": (True, "20240101_000000", 1), "H": (False, None, 0)}


def test_ledger_drift(spark):
    ledger = spark.createDataFrame(
        [("r1", "gone"), ("r2", "gone"), ("r2", "gone"), ("r1", "kept"), ("r3", "late"), ("r1", None)],
        "snapshot string, dataset_name string")
    listed = spark.createDataFrame([("kept",), ("kept",), ("new",), (None,)], "name string")
    got = sorted(tuple(r) for r in po.ledger_drift(ledger, listed).collect())
    assert got == [("gone", "r1", "r2", 2), ("late", "r3", "r3", 1)]


def test_failed_datasets_say_what_is_missing(spark, tmp_path):
    listing = "".join(f'<li class="dataset-item"><h2 class="dataset-heading"><a href="/dataset/{d}">{d}</a></h2></li>' for d in ("d1", "d2", "d3", "d4"))
    pages = [(f"{BASE}/o?page=1", 1, listing)]
    pages += [(f"{BASE}/dataset/{d}", None, f'<li class="resource-item"><a class="heading" href="/r/{d}">Cases <span>csv</span></a></li>') for d in ("d2", "d3", "d4")]
    pages += [(f"{BASE}/r/d3", None, "<p>no link</p>"), (f"{BASE}/r/d4", None, file_page("/f/a.csv"))]
    spark.createDataFrame(pages, "url string, page long, html string").write.parquet(f"{tmp_path}/portal_pages.parquet")
    spark.createDataFrame([], "source string, snapshot string, file_name string, status string").write.parquet(f"{tmp_path}/landed_files.parquet")
    spark.createDataFrame([], "snapshot string, dataset_name string").write.parquet(f"{tmp_path}/portal_ledger.parquet")
    assert {tuple(r) for r in failed_datasets(spark, str(tmp_path)).collect()} == {("d1", "no_resource"), ("d2", "no_page"), ("d3", "no_link")}


def test_ledger_replay_keeps_names_from_their_first_run_on(spark):
    files = spark.createDataFrame([("health", "1", "a_x.csv", None), ("health", "2", "b_x.json", "complete"), ("health", "3", "c_x.json", "in_progress"),
                                   ("health", "tmp_4", "c_x.csv", None)], "source string, snapshot string, file_name string, status string")
    ledger = spark.createDataFrame([("1", "old"), ("2", "later")], "snapshot string, dataset_name string")
    names = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    got = {(r.snapshot, r.dataset_name, r.added_in) for r in inc.replay_history(files, ledger, names).collect()}
    assert got == {(run, "a", "1") for run in "123"} | {(run, "old", "1") for run in "123"} | {(run, "b", "2") for run in "23"}
