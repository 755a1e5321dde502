"""Main text on held-out pages, and embedding groups against all pairs."""

import random

import numpy as np

from queuecast.llm import dom, vectors, webtext


def test_main_text_of_unseen_pages():
    model = webtext.train_extractor()
    rng = random.Random(99)
    right = total = 0
    for _ in range(60):
        page = dom.read_page(webtext.training_page(rng), "data-main")
        kept = webtext.choose_nodes(page, model.log_odds(webtext.node_features(page)))
        right += sum(k == m for k, m in zip(kept[1:], page.marks[1:]))
        total += len(kept) - 1
        assert all(kept[page.parents[i]] for i in range(1, len(kept)) if kept[i])
    assert right >= 0.97 * total
    page = ("<body><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One &amp;\n two<p>Three<script>var a='</p>'</script>"
            "</article><footer>&copy; us</footer></body>")
    assert webtext.extract_text(page, model) == "Title\nOne & two\nThree"
    assert webtext.extract_text(None, model) == webtext.extract_text("", model) == ""


def test_text_after_a_self_closed_drawing_is_read():
    for drawing in ('<svg/>', '<svg class="a=b"/>', "<svg hidden />", "<svg class=icon/>x</svg>", "<svg><svg/>x</svg>"):
        page = dom.read_page(f"<p>One {drawing}two</p><p>Three</p>")
        assert dom.block_text(page, [True] * len(page.tags)) == "One two\nThree"


def test_vector_groups_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)  # so that buckets are split
    random_ = np.random.default_rng(4)
    base = random_.normal(size=(12, 16))
    rows = [(k, (base[k % 12] + 0.12 * random_.normal(size=16)).tolist(), k % 2) for k in range(70)]
    rows += [(70, rows[0][1], 0), (71, None, 0), (72, [0.0] * 16, 0), (73, rows[0][1], None), (74, [float("nan")] * 16, 0)]
    got = {r.vec_id: r for r in vectors.similar_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    usable = [(i, np.array(v) / np.linalg.norm(v), y) for i, v, y in rows if i <= 70]
    links = {i: {j for j, w, z in usable if i != j and y == z and v @ w >= 0.93} for i, v, y in usable}
    group = {i: i for i in got}
    for _ in got:
        group = {i: min([g, *(group[j] for j in links.get(i, ()))]) for i, g in group.items()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(links.get(i, ())) for i in got}
    assert {i: r.component_id for i, r in got.items()} == group


def test_apostrophes_outside_quoted_values_hide_no_text():
    source = """<p title=don't>One</p><p>Two isn't lost</p><p title = 'a > b' class="x">Three</p><p it's>Four</p>"""
    page = dom.read_page(source)
    assert dom.block_text(page, [True] * len(page.tags)) == "One\nTwo isn't lost\nThree\nFour"


def test_very_deep_nesting_keeps_its_text():
    page = dom.read_page("<div>" * 50_000 + "<p>in" + "</i></div>" * 50_000 + "<p>out")
    assert dom.block_text(page, [True] * len(page.tags)) == "in\nout"
    assert page.parents[-1] == 0 and page.parents[50_001] == 50_000
