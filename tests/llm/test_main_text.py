from html import escape
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.sites import SITE_TEMPLATES
from tests.support import assert_same_rows, create_df, rows
from tillbook.llm import crf
from tillbook.llm.block_features import PageOutline
from tillbook.llm.main_text import (
    extract_main_text,
    synthesize_labelled_pages,
    train_extractor,
)
from tillbook.llm.page_blocks import parse_page
from tillbook.llm.page_layouts import SyntheticPage

PAGES_SCHEMA = "page_id long, url string, html string"
LABELLED_SCHEMA = "html string, main_text string"


@pytest.fixture(scope="module")
def extractor(spark):
    pages = [(seed, None, f"<p>{generate_text(seed, 300)}") for seed in range(8)] + [
        (None, None, None)
    ]
    return train_extractor(
        synthesize_labelled_pages(create_df(spark, pages, PAGES_SCHEMA))
    )


def generate_site_page(template, seed):
    """Return the HTML and expected main text of a page in a language not seen in training."""
    rng = Random(seed)
    title = generate_text(seed, 6, "bb")
    texts = [
        f"{generate_text(rng.random(), rng.randint(1, 90), 'bb')}."
        for _ in range(2 + seed % 7)
    ]
    boilerplate = {
        name: f"{generate_text(rng.random(), rng.randint(4, 30), 'bb')}."
        for name in "abcdef"
    }
    paragraphs = [f"<p>{text}</p>" for text in texts]
    start = "".join(paragraphs[: len(texts) // 2])
    end = "".join(paragraphs[len(texts) // 2 :])
    body = template.format(
        title=title, article=start + end, start=start, end=end, **boilerplate
    )
    return f"<title>{title}</title>{body}", "\n".join([title, *texts])


def exact_match_rate(extractor, pages):
    htmls, articles = zip(*pages)
    extracted = extractor.main_texts(pa.array(htmls))["text"]
    return np.mean([text == article for text, article in zip(extracted, articles)])


@pytest.mark.parametrize("site", SITE_TEMPLATES)
def test_extracts_exact_text_from_hand_written_sites(extractor, site):
    assert (
        exact_match_rate(
            extractor,
            [generate_site_page(SITE_TEMPLATES[site], seed) for seed in range(100)],
        )
        >= 0.9
    )


def test_extracts_exact_text_from_held_out_layouts(extractor):
    pages = [
        SyntheticPage(generate_text(seed, 200, "cc").split(), seed)
        for seed in range(500)
    ]
    assert (
        exact_match_rate(extractor, [(page.html, page.main_text) for page in pages])
        >= 0.9
    )


def test_returns_one_row_per_edge_case_page(spark, extractor):
    lines = [f"{generate_text(seed, 12)} <&> 🙂" for seed in range(5000)]
    long_page = "".join(f"<p>{escape(line)}" for line in lines)
    cases = [
        (1, "u", None, ""),
        (2, None, "", ""),
        (None, "u", "plain words", "plain words"),
        *[(3, "u", "<article><p>said twice.</article>", "said twice.")] * 2,
        (4, "u", "<nav><a href=/>Home</a></nav><script>'<p>no</p>'</script>", ""),
        (5, "u", f"<article>{long_page}</article><footer>© them", "\n".join(lines)),
        (6, "u", "<article>" + "<div>" * 50_000 + "<p>deep down.", "deep down."),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    result_df = extract_main_text(pages_df.withColumn("text", pages_df.url), extractor)
    assert_same_rows(
        result_df, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )


def test_extractor_trained_on_empty_input_extracts_nothing(spark):
    pages_df = create_df(spark, [], PAGES_SCHEMA)
    empty_extractor = train_extractor(synthesize_labelled_pages(pages_df))
    assert rows(extract_main_text(pages_df, empty_extractor)) == []
    assert empty_extractor.main_texts(pa.array(["<article><p>Words."])) == {
        "text": [""]
    }


def test_training_labels_determine_extracted_text(spark):
    template = "<article><p>{}</p></article><footer>{}</footer>"
    examples = [
        (
            template.format(generate_text(n, 40), generate_text(-n, 9)),
            generate_text(-n, 9),
        )
        for n in range(1, 60)
    ]
    footer_extractor = train_extractor(
        create_df(spark, [*examples, (None, None)], LABELLED_SCHEMA), max_chains=20
    )
    unseen_pages = pa.array([template.format(generate_text(0, 40), "the end")])
    assert footer_extractor.main_texts(unseen_pages)["text"] == ["the end"]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;e &amp;lt; &#x1F642;", ["a bc d e &lt; 🙂"]),
        ("<div>one<p>two<p>three</div>four", ["one", "two", "three", "four"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            "<title>t</title><style>p{}</style>a<script>'</p>'</script>b<!-- <p>c -->",
            ["ab"],
        ),
        ("<noscript><p>off</p></noscript><select><option>x</select>on", ["on"]),
        ("</div></p>stray<![odd[ x ]]> AT&T", ["stray AT&T"]),
        ('cut <a href="', ["cut"]),
        (f"&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(8),
)
def test_parses_page_into_visible_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


_FRAGMENTS = [
    *"<p> </p> <div> </div> <h1> <li> <td> <svg> </body>".split(),
    "<a href=x>",
]
_FRAGMENTS += "<![ <!-- --> < &# x".split()


@given(st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, derandomize=True, max_examples=500)
def test_malformed_html_yields_features_and_transition_type_per_block(html):
    page = parse_page(html)
    outline = PageOutline(page)
    assert (
        len(list(outline.features())) == len(list(outline.joints())) == len(page.blocks)
    )


def test_viterbi_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    transition_types, labels, parameters = *rng.integers(0, 2, (2, 8)), rng.normal(
        size=13
    )
    offsets = np.array([0, 5, 5, 6, 8])
    batch = crf.SequenceBatch(
        np.arange(8).repeat(2), rng.integers(0, 5, 16), transition_types, offsets
    )
    model = crf.LinearChainCRF(parameters[:5], parameters[5:].reshape(2, 2, 2))

    def score_path(path):
        transition_scores = (
            model.transitions[transition_types[i], path[i - 1], path[i]]
            for i in (1, 2, 3, 4, 7)
        )
        return model.scores(batch)[:, 1] @ path + sum(transition_scores)

    def compute_loss(weights):
        return crf.penalised_loss(batch, labels, 5, 0.0, weights)

    paths = list(product((0, 1), repeat=8))
    assert tuple(model.viterbi(batch)) == max(paths, key=score_path)
    loss, gradient = compute_loss(parameters)
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(map(score_path, paths))) - score_path(labels)
    )
    numerical_gradient = [
        (compute_loss(parameters + step)[0] - loss) / 1e-6 for step in np.eye(13) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)
