"""Files in stated and unstated dialects."""

from wattline.plans import manifest
from wattline.sources.dialects import best_dialects, read_with_fallback

FILES = {
    "mixed": "Preamble line\n\nDATE;REGION;VALUE\n01/01/2024;North;2864,4\n02/01/2024;South;3275.0\n03/01/2024;East;-\n",
    "comma": "a;b\nx;1.234,5\ny;2.000\nz;7,25\n",
    "point": "a,b\r\nx,12.5\r\ny,7\r\n",
    "thousands": "a\tb\nx\t1,234.5\ny\t12,000\n",
    "single": "only\none\ncolumn\n",
    "empty": "",
    "wide": "n|m\n1|2|3\n4|5\n\n6|\n",
}


def files(spark):
    rows = [(name, text.encode()) for name, text in FILES.items()] + [("latin", "pays;x\nÉtat;1,5\n".encode("latin-1")), ("none", None)]
    return spark.createDataFrame(rows, "code string, content binary")


def test_each_file_gets_its_dialect(spark):
    found = {r.code: (r.separator, r.numbers, r.width) for r in best_dialects(files(spark), "code").collect()}
    assert found == {"mixed": (";", "either", 3), "comma": (";", "comma", 2), "point": (",", "point", 2), "thousands": ("\t", "point", 2),
                     "wide": ("|", "point", 2), "latin": (";", "comma", 2)}


def test_cells_are_read_in_that_dialect(spark):
    cells = {}
    for r in read_with_fallback(files(spark), "code").collect():
        cells.setdefault(r.code, {})[r.line_no, r.column] = r.text if r.number is None else r.number
    assert cells["mixed"] == {(4, "DATE"): "01/01/2024", (4, "REGION"): "North", (4, "VALUE"): 2864.4, (5, "DATE"): "02/01/2024", (5, "REGION"): "South",
                              (5, "VALUE"): 3275.0, (6, "DATE"): "03/01/2024", (6, "REGION"): "East", (6, "VALUE"): "-"}
    assert [cells["comma"][i, "b"] for i in (2, 3, 4)] == [1234.5, 2000.0, 7.25]
    assert cells["thousands"][3, "b"] == 12000.0 and cells["latin"][2, "pays"] == "État"
    assert cells["wide"] == {(2, "n"): 1, (2, "m"): 2, (3, "n"): 4, (3, "m"): 5, (5, "n"): 6, (5, "m"): None}


def test_landed_files_agree_with_the_stated_reader(spark, data_dir):
    cells = manifest.landed_cells(spark, data_dir)
    assert {tuple(r) for r in cells.select("separator", "numbers").distinct().collect()} <= {(";", "either"), (";", "point"), (";", "comma")}
    stated = manifest.L.observation_rows(manifest.listing(spark, data_dir, ["code", "content"])).where("value is not null")
    values = cells.where("column = 'VALUE' and number is not null").select("code", "line_no", "number")
    assert values.count() == stated.count()
    assert values.exceptAll(stated.select("code", "line_no", "value")).count() == 0
