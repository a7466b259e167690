from gridcast.plans.energy import hour_gaps
from gridcast.sources.html_tables import cell_text, first_table_with_class, tbody_rows


def test_character_references(spark):
    cells = {"Fr&uuml;hling": "Frühling", "Fr&#252;hling": "Frühling", "Fr&#xFC;h &#8211; sp&auml;t": "Früh – spät",
             "&nbsp;<b>a</b> &amp;lt; b ": "a &lt; b", "&unknown; &#99999999;": "&unknown; &#99999999;", "": ""}
    rows = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", cell_text("cell").alias("text"))
    assert {r.cell: r.text for r in rows.collect()} == cells


def test_table_inside_a_layout_table(spark):
    inner = '<table id="x" class="wide table"><tbody><tr><td>1</td></tr></tbody></table>'
    pages = [f'<table class="layout"><tr><td><table class="table-small"></table>{inner}</td></tr></table>', "<p>none</p>"]
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r[0] for r in df.select(first_table_with_class("html", "table")).collect()] == [inner, None]


def test_table_inside_a_cell(spark):
    inner = "<TABLE class='table'><tbody><tr><td>in</td><td>ner</td></tr></tbody></TABLE>"
    page = (f'<p><table class="table"><tbody><tr><td>a</td><td>b {inner}{inner}</td></tr><tr><td>c</td></tr></tbody></table>'
            '<table class="table"><tbody><tr><td>other</td></tr></tbody></table>')
    df = spark.createDataFrame([(page,), (page.replace("</table>", ""),)], "html string")
    rows = df.select(tbody_rows(first_table_with_class("html", "table"))).collect()
    assert rows[0][0] == ["<td>a</td><td>b innerinner</td>", "<td>c</td>"] and not rows[1][0]


def test_station_without_full_hours_is_one_gap(spark):
    df = spark.sql("SELECT 'a' AS city, TIMESTAMP '2019-01-01 05:30:00' AS timestamp")
    gaps = hour_gaps(df, "city", "2019-01-01T00:00:00Z", "2019-01-02T23:00:00Z")
    assert [(r.city, r.gap_hours) for r in gaps.collect()] == [("a", 48)]
