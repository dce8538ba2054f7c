"""The HTML walk on hand-written pages, malformed ones included (no Spark)."""

import pyarrow as pa

from matchlake.operators import extract as X
from matchlake.operators import html_walk as W


def test_unclosed_cells_end_at_next_cell():
    doc = W.parse("<table><tr><td>a<td> b <td>c</tr></table>")
    assert [td.text() for td in doc.find_all("td")] == ["a", "b", "c"]


def test_stray_end_tag_is_ignored_and_entities_decoded():
    doc = W.parse("<div><p>x</span>Fox &amp; Hound</p></div>")
    assert doc.find("p").text() == "xFox & Hound"


def test_seasons_need_a_quoted_token():
    body = ("<ul><li class='season-link'><a onclick='f(\"S16\", 1)'>16</a></li>"
            "<li class='season-link'><a>none</a></li><li class='other'><a onclick='f(\"S1\")'>x</a></li></ul>")
    assert [r["onclick"] for r in W.walk_seasons(body)] == ['f("S16", 1)', None]


def test_filters_need_three_tables():
    one = "<table class='region_filter'><tr><td><a href='/season-S16/'>S16</a></td></tr></table>"
    assert W.walk_filters(one * 2) == []
    assert len(W.walk_filters(one * 3)) == 3


def test_player_rows_with_short_row_and_missing_link():
    cells = "".join(f"<td>{i}</td>" for i in range(24))
    body = ("<table class='table_list playerslist tablesaw trhover'><tr><th>Player</th></tr>"
            f"<tr><td><a href='./player-stats/7/'>Tom &amp; Jo</a></td><td><span> KR </span></td>{cells}</tr>"
            "<tr><td>short</td></tr>"
            f"<tr><td>NoLink</td><td>FR</td>{cells}</tr></table>")
    rows = W.walk_player_list(body)
    assert [r["n_cells"] for r in rows] == [0, 26, 1, 26]
    assert rows[1]["cells"][0] == "Tom & Jo" and rows[1]["link"] == "./player-stats/7/"
    assert rows[1]["country"] == "KR"
    assert rows[3]["link"] is None and rows[3]["country"] == "FR"


def test_team_list_keeps_unknown_labels():
    body = ("<table class='table_list playerslist tablesaw trhover'><tr><th>Name</th><th>Elder%</th></tr>"
            "<tr><td>TWINS</td><td>10%</td><td>surplus</td></tr></table>")
    rows = W.walk_team_list(body)
    assert rows[1]["labels"] == ["Name", "Elder%"] and rows[1]["cells"] == ["TWINS", "10%", "surplus"]


def test_game_side_result_ignores_team_name():
    side = ("<div class='col-12 col-sm-6'><div class='{cls}'><a href='#'>{team}</a> - {res}</div>"
            "<div class='row' style='min-height: 47px'><span class='score-box'><img alt='Kills'> 12</span>"
            "<span class='score-box'><img alt='Team Gold'> 61.2k</span>"
            "<img class='champion_icon_XS' alt='Ocean'></div>"
            "<div class='row'><img class='champion_icon_light' alt='First Blood'></div>"
            "<div class='row'><div class='col-2'>Bans</div><div class='col-10'>"
            "<img class='champion_icon_medium' alt='Zed'><img class='champion_icon_medium' alt=''></div></div>"
            "<div class='row'><div class='col-2'>Picks</div><div class='col-10'>"
            "<img class='champion_icon_medium' alt='Ahri'></div></div></div>")
    body = ("<div class='row rowbreak'>" + side.format(cls="blue-line-header", team="KWIN TWINS", res="LOSS")
            + side.format(cls="red-line-header", team="B", res="WIN") + "</div>")
    sides = W.walk_game(body)[0]["teams"]
    assert [s["team"] for s in sides] == ["KWIN TWINS", "B"]
    assert ["WIN" in s["header_rest"] for s in sides] == [False, True]
    assert sides[0]["stats"] == [{"alt": "Kills", "token": "12"}, {"alt": "Team Gold", "token": "61.2k"}]
    assert sides[0]["Bans"] == ["Zed"] and sides[0]["Picks"] == ["Ahri"]
    assert sides[0]["dragon_types"] == ["Ocean"] and sides[0]["light_alts"] == ["First Blood"]


def test_side_without_stats_row_gives_nothing():
    body = "<div class='row rowbreak'><div class='col-12 col-sm-6'><div class='blue-line-header'><a>A</a></div></div></div>"
    assert W.walk_game(body)[0]["teams"] == []


def _pages(spark, kind, *bodies):
    rows = [(i, "u", kind, {"role": "TOP"}, 200, b) for i, b in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, "page_id long, url string, kind string, params map<string,string>, status int, body string")


def test_player_tables_need_both_sides(spark):
    row = ("<tr><td><a href='../champion-stats/1/' title='Ahri stats'><img></a>"
           "<a href='../player-stats/2/'>Ana</a><td>18</td><td>3/0/4</td><td>200 CS</td></tr>")
    table = f"<table class='playersInfosLine'><tr><th>P</th></tr>{row}<tr><td>x<td>1<td>bad<td>CS</tr></table>"
    head = ("<![foo[ x ]]><ul><li class='game-menu-button-active'><a>Game 2</a></li></ul>"
            "<div class='blue-line-header'><a>A</a></div><div class='red-line-header'><a>B</a></div>")
    pages = _pages(spark, "game", head + table, head + table + table.replace("Ana", "Bo"), "")
    got = sorted(map(tuple, X.extract_player_games(pages).collect()), key=str)
    assert got == [
        (2, "u", "blue", 2, 2, "Ana", "A", "Ahri", 3, 0, 4, 200), (2, "u", "blue", 3, 2, None, "A", None, 0, 0, 0, 0),
        (2, "u", "red", 2, 2, "Bo", "B", "Ahri", 3, 0, 4, 200), (2, "u", "red", 3, 2, None, "B", None, 0, 0, 0, 0)]


def test_champion_list_pick_column(spark):
    body = ("<table class='table_list'><tr><th>Champion</th><th>Picks</th></tr>"
            "<tr><td><a> Nyolt &amp; Sab </a></td><td>12</td></tr><tr><td>no link</td><td>3</td></tr>"
            "<tr><td><a>Short</a></td></tr><tr><td><a>Zed</a></td><td>-</td></tr></table>")
    pages = _pages(spark, "champions", body, "<table class='table_list'><tr><th>Bans</th></tr></table>")
    assert sorted(map(tuple, X.extract_role_picks(pages).collect())) == \
        [(1, 2, "Nyolt & Sab", "TOP", 12), (1, 5, "Zed", "TOP", 0)]


def test_nested_table_rows_are_descendants():
    body = ("<table class='table_list'><tr><td><a href='x'>m</a></td><td><table><tr><td>in</td></tr></table></td></tr></table>")
    rows = W.walk_match_list(body)
    assert rows[0]["n_cells"] == 3


def test_match_page_links():
    body = ("<ul><li class='game-menu-button'><a href='../game/stats/1/page-summary/'>S</a></li>"
            "<li class='game-menu-button'><a href='../game/stats/1/page-game/'>Game 1</a></li>"
            "<li class='game-menu-button-active'><a href='../game/stats/2/page-game/'>Game 2</a></li></ul>")
    assert W.walk_match_page(body) == [{"hrefs": ["../game/stats/1/page-summary/", "../game/stats/1/page-game/"]}]


def test_rows_are_handed_on_in_small_batches():
    page = "<table class='table_list'>" + "<tr><td><a href='x'>A vs B</a></td></tr>" * 100 + "</table>"
    pages = pa.RecordBatch.from_pylist([{"page_id": i, "body": page, "url": "u", "params": None} for i in range(50)])
    schema = pa.schema([("page_id", pa.int64()), ("row_number", pa.int32()), ("link_text", pa.string())])
    sizes = [b.num_rows for b in W.arrow_batches("match_list", schema)(iter([pages]))]
    assert sum(sizes) == 5000 and max(sizes) <= W.ROWS_AT_ONCE + 100


#: Made up for the tests: an unclosed cell, an entity, a comment, a script and attributes of every form.
MIXED = ("<!DOCTYPE html><table class='a b'><tr><td width=5 nowrap>1 &lt; 2<td><a href=\"/x?a=1&amp;b=2\">link</a><!-- <td> --></tr>"
         "<tr><td><script>if (a<b) '</td>'</script><br/>last</td></tr></table>")


def test_plain_markup_needs_no_standard_parser(monkeypatch):
    def refuse(self, i):
        raise AssertionError("the standard parser read a plain tag")

    monkeypatch.setattr(W.HTMLParser, "parse_starttag", refuse)
    doc = W.parse('<!DOCTYPE html><div class="row wide"><IMG alt="Kills"> 18 <b>Fox &amp; Hound</b><!-- no --></div>')
    assert [(e.tag, e.attrs) for e in doc.descendants()] == [("div", {"class": "row wide"}), ("img", {"alt": "Kills"}), ("b", {})]
    assert doc.find("div", ("wide",)).text() == "18 Fox & Hound"


def test_unusual_markup_reads_as_by_the_standard_parser():
    def tree(doc):
        return [(e.tag, e.attrs, e.parent.tag, e.strings()) for e in doc.descendants()]

    for page in (MIXED, MIXED.replace("<br/>", "<3 ") + MIXED, MIXED + "<td a='", MIXED + "<?x> y > z"):
        builder = W._TreeBuilder()
        builder.feed(page)
        builder.close()
        builder._close_from(0)
        assert tree(W.parse(page)) == tree(builder.root)
    assert W.parse(MIXED).find("a").attrs == {"href": "/x?a=1&b=2"}


GAME_PAGE = ('<div class="blue-line-header"><a href="/t/1">Foxes</a></div><table class="playersInfosLine"><tr><td><a href="/p/1" title="Ann">Ann</a></td>'
             '<td>1/2/3</td></tr></table><div class="row rowbreak"><div class="col-12 col-sm-6"></div></div>')


def test_game_pages_are_read_for_the_wanted_fields_only(monkeypatch):
    def refuse(block):
        raise AssertionError("a team's block was read")

    monkeypatch.setattr(W, "_team_block", refuse)
    schema = pa.schema([("page_id", pa.int64()), ("blue", pa.string()), ("game_label", pa.string())])
    pages = pa.record_batch({"page_id": [1], "body": [GAME_PAGE], "url": ["u"], "params": [None]})
    rows = [r for b in W.arrow_batches("game", schema)(iter([pages])) for r in b.to_pylist()]
    assert rows == [{"page_id": 1, "blue": "Foxes", "game_label": None}]


def test_attributes_are_read_when_asked_for(monkeypatch):
    with monkeypatch.context() as patched:
        patched.setattr(W, "QUOTED_ATTRIBUTE", None)
        link = W.parse('<td><a HREF="/t/1" title="Foxes">Foxes</a></td>').find("a")
    assert link.attrs == {"href": "/t/1", "title": "Foxes"}
