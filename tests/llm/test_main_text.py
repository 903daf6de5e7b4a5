import html
import re

import pyarrow as pa
import pytest

from ledgermill.llm import main_text
from ledgermill.llm.page_layouts import labelled_page
from ledgermill.llm.queries import load
from tests.support import records

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning the lower fields were under water."
)
SECOND_PARAGRAPH = (
    "Farmers moved their herds to the ridge before the bridge was closed."
)

# Handwritten test pages with layouts that are not in the training data.
PAGES = {
    f"""<body><header><a href=/>Gazette</a><p>News since 1901</p></header><nav><a href=/a>Home</a></nav>
    <div id="cookie-banner"><p>We use cookies to improve your experience on this site.</p><button>OK</button></div>
    <main><article><header><h1>Flood &amp; fields</h1></header><p>{FIRST_PARAGRAPH}</p>
    <div class="ad-slot">Buy our boots today, at half their usual price.</div><h2>Later</h2><p>{SECOND_PARAGRAPH}
    <ul><li>Sand bags<li>Pumps</ul><script>document.write("<p>no</p>")</script></article>
    <section id="comments"><h3>Comments</h3><article><p>{FIRST_PARAGRAPH} I saw it too.</p></article></section>
    </main><aside><p>Our other stories cover the harvest and the fair.</p></aside>
    <form><label>Mail</label><input><select><option>Daily</select></form><footer>&copy; Gazette</footer>""": (
        f"Flood & fields\n\n{FIRST_PARAGRAPH}\n\nLater\n\n{SECOND_PARAGRAPH}\n\nSand bags\n\nPumps"
    ),
    f"""<div class="page has-sidebar"><div class="topNav"><a href=/>Home</a> | <a href=/b>About</a></div>
    <div class="post-body"><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>See <a href=/m>the\n map</a>,<br>too&#33;</div>
    <div class="sidebar"><p>{SECOND_PARAGRAPH}</p></div><div class="comment"><div class="content">{SECOND_PARAGRAPH}</div></div></div>""": (
        f"Flood\n\n{FIRST_PARAGRAPH}\n\nSee the map, too!"
    ),
    f"<div><a href=/>Home</a> <a href=/b>News</a></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>© Gazette</div>": (
        f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    ),
    f"<article><p><b>{FIRST_PARAGRAPH}<br><p>No.<p hidden>secret<p style='display:none'>gone</article><footer>x": (
        f"{FIRST_PARAGRAPH}\n\nNo."
    ),
    f"""<form id=all><div class=x1><a href=/>Home</a></div><div class=cookiebar>{SECOND_PARAGRAPH}</div>
    <div class=x2><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div class=x3><p>{SECOND_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></form>""": (
        f"Flood\n\n{FIRST_PARAGRAPH}"
    ),
    "<article>" + f"<p>{FIRST_PARAGRAPH}" * 5000: "\n\n".join([FIRST_PARAGRAPH] * 5000),
    "<nav><a href=/>Home</a></nav>": "",
    "": "",
    None: "",
}

STORY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
ASIDE = "<p>Our other stories cover the harvest and the fair."
# Synthetic markup that is easy to misclassify, mapped to the expected article blocks.
EDGE_CASE_PAGES = {
    f"<article><div>{FIRST_PARAGRAPH}<hr>{SECOND_PARAGRAPH}</div></article>": [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<article>{FIRST_PARAGRAPH}<figure><img src=x></figure>{SECOND_PARAGRAPH}</article>": [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<article>{FIRST_PARAGRAPH} <script>x</script><div hidden></div>{SECOND_PARAGRAPH}</article>": [
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ],
    "<article><p>It <x-term>rose</x-term> by <math><mn>2</mn><mi>m</mi></math>.</article>": [
        "It rose by 2m."
    ],
    f"<article><p><svg/>{FIRST_PARAGRAPH}<p><svg><title/></svg>{SECOND_PARAGRAPH}</article>": [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<article><p>{FIRST_PARAGRAPH}<p style='visibility: hidden'>{SECOND_PARAGRAPH}</article>": [
        FIRST_PARAGRAPH
    ],
    f"<article><p>{FIRST_PARAGRAPH}<h2 id=social-costs>Social costs</h2><p>{SECOND_PARAGRAPH}</article>": [
        FIRST_PARAGRAPH,
        "Social costs",
        SECOND_PARAGRAPH,
    ],
    f"<article><section id=the-search-for-cows><h2>The search for cows</h2><p>{FIRST_PARAGRAPH}</section>"
    f"<section id=related-stories><h2>Related stories</h2>{ASIDE}</section></article>": [
        "The search for cows",
        FIRST_PARAGRAPH,
    ],
    f"<article><header><h2>Flood</h2></header><p>{FIRST_PARAGRAPH}</article>": [
        "Flood",
        FIRST_PARAGRAPH,
    ],
    f"<div class=content-sidebar-wrap><article>{STORY}</article><aside>{ASIDE}</aside></div>": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<div class=widget><div class=post>{STORY}</div></div><div class=widget>{ASIDE}</div>": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<form><article>{STORY}</article></form>": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<article class=comments-open>{STORY}<div class=comments>{ASIDE}</div></article>": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
    f"<article><p>{FIRST_PARAGRAPH}</article><div class=comments><article><h1>Re</h1>{ASIDE * 3}</article></div>": [
        FIRST_PARAGRAPH
    ],
    f"<aside><article>{STORY}</article></aside>": [],
    f"<table><tr><td><a href=/>Home</a><br><a href=/b>News</a><td>{STORY}</table>": [
        "Flood",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ],
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return main_text.fit_extractor(
        main_text.bootstrap_labels(load(spark, sample_dir, "pages"))
    )


def test_extracts_main_text_from_handwritten_pages(spark, model):
    rows = [(None, page, "old", "mine") for page in [*PAGES, *PAGES]]
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, text string, result string"
    )
    extracted = records(main_text.extract_main_text(pages_df, model))
    assert [(row["text"], row["result"]) for row in extracted] == [
        (text, "mine") for text in PAGES.values()
    ] * 2
    assert main_text.extract_main_text(pages_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    ("markup", "blocks"), EDGE_CASE_PAGES.items(), ids=range(len(EDGE_CASE_PAGES))
)
def test_extracts_main_text_from_misleading_markup(model, markup, blocks):
    page = f"<nav><a href=/>Home</a></nav>{markup}<footer>Gazette</footer>"
    assert model(pa.array([page])).to_pylist() == ["\n\n".join(blocks)]


def test_accuracy_on_held_out_layouts(model):
    pages, expected_texts = zip(*map(labelled_page, range(10_000, 10_400)))
    assert sum(
        map(str.__eq__, model(pa.array(pages)).to_pylist(), expected_texts)
    ) >= 0.95 * len(pages)


def test_extracts_article_from_held_out_corpus_pages(spark, large_dir, model):
    for row in records(
        main_text.extract_main_text(load(spark, large_dir, "pages"), model)
    ):
        parts = re.split(
            "<(?:p|h1)>",
            row["html"].partition("<article>")[2].partition("</article>")[0],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        assert row["text"] == "\n\n".join(filter(None, blocks))


def test_bootstraps_model_from_empty_table(spark):
    labelled = main_text.bootstrap_labels(
        spark.createDataFrame([], "html string"), n_composed=100
    )
    assert main_text.fit_extractor(labelled)(
        pa.array([f"<nav>Home</nav><article><p>{FIRST_PARAGRAPH}"])
    ).to_pylist() == [FIRST_PARAGRAPH]
