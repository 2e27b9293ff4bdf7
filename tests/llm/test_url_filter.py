import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ballast.llm.queries import URL_RULES, url_verdicts
from ballast.llm.statements import URL_RULE_MATCHES
from ballast.llm.url_filter import UrlRule, filter_urls
from ballast.llm.url_model import CALIBRATION_FOLDS, UrlModel
from tests.llm.samples import query_corpus, with_clashing_columns, words
from tests.support import assert_same_rows, get_final_plan, create_dataframe, values

# Synthetic test URLs.
GOOD = [
    f"https://{word}.library.test/article/{n}" for n, word in enumerate(words(150, 1))
]
BAD = [f"http://win-{word}-now.test/?ref={n}é" for n, word in enumerate(words(150, 2))]


def log_likelihood(url, examples, order, min_share):
    """Return the mean per-byte log-likelihood with interpolated Witten-Bell smoothing.

    The probability mass of rare n-grams backs off to the shorter context.
    """
    padded_url, *texts = (
        b"\xfe" + text.encode() + b"\xff" for text in [url, *examples]
    )
    prefixes = [text[:end] for text in texts for end in range(2, len(text) + 1)]
    ngram_counts = Counter(
        prefix[-n:]
        for prefix in prefixes
        for n in range(1, min(order, len(prefix)) + 1)
    )
    min_count = min_share * sum(len(text) - 1 for text in texts)
    total_log_prob = 0.0
    for end in range(2, len(padded_url) + 1):
        prob = 1 / 256
        for n in range(1, min(order, end) + 1):
            ngram = padded_url[end - n : end]
            next_byte_counts = [
                count
                for byte in range(256)
                if (count := ngram_counts[ngram[:-1] + bytes([byte])])
            ]
            denominator = sum(next_byte_counts) + len(next_byte_counts) or 1
            ngram_count = ngram_counts[ngram] if ngram_counts[ngram] >= min_count else 0
            prob = (
                ngram_count / denominator
                + (
                    1
                    - sum(count for count in next_byte_counts if count >= min_count)
                    / denominator
                )
                * prob
            )
        total_log_prob += math.log(prob)
    return total_log_prob / (len(padded_url) - 1)


@pytest.fixture(scope="module")
def examples(spark):
    rows = (
        [(url, False) for url in GOOD[:100] + GOOD[:9]]
        + [(url, True) for url in BAD[:100]]
        + [("unlabelled", None)]
    )
    return create_dataframe(spark, "url string, bad boolean", rows)


@pytest.fixture(scope="module")
def model(examples):
    return UrlModel.fit(examples, col("bad"), order=4, min_share=1e-3)


def test_log_ratios_match_witten_bell_reference(spark, examples, model):
    fold_expr = f"pmod(xxhash64(X'FE' || binary(url) || X'FF'), {CALIBRATION_FOLDS})"
    training_rows = examples.where(f"{fold_expr} > 0").distinct().collect()
    good_urls, bad_urls = (
        [row.url for row in training_rows if row.bad is label]
        for label in (False, True)
    )
    urls = [GOOD[0], GOOD[-1], BAD[-1], "", "ftp://日本"]
    scored_df = model.score(
        create_dataframe(spark, "n int, url string", enumerate(urls))
    )
    expected = [
        log_likelihood(url, bad_urls, 4, 1e-3) - log_likelihood(url, good_urls, 4, 1e-3)
        for url in urls
    ]
    assert values(scored_df, "log_ratio", by="n") == pytest.approx(expected)


def test_classifies_unseen_urls_with_high_confidence(spark, model):
    verdicts_df = filter_urls(
        create_dataframe(spark, "n int, url string", enumerate(GOOD[100:] + BAD[100:])),
        [],
        model=model,
    )
    verdicts, reject_probs = zip(
        *values(verdicts_df, "verdict reject_probability", by="n")
    )
    assert verdicts == ("allow",) * 50 + ("block",) * 50
    assert np.mean(reject_probs[:50]) < 0.15 and np.mean(reject_probs[50:]) > 0.85


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark, model):
    cases = {
        "https://A.WWW.Example.com/en/x?y": (
            "a.www.example.com",
            "/en/x",
            "www.example.com/en/",
        ),
        "http://m.example.com/en/#/a": ("m.example.com", "/en/", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/\nb": ("example.com", "/EN/\nb", "com/"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None),
        "http://É.net:80/es/": ("É.net:80", "/es/", None),
        "x://net/fr/" + "y" * 50_000: ("net", "/fr/" + "y" * 50_000, "net/fr/"),
        "example.com/en/": ("", "", None),
        None: ("", "", None),
    }
    pages_df = with_clashing_columns(
        create_dataframe(spark, "n int, url string", 2 * list(enumerate(cases)))
    )
    rows = (
        filter_urls(
            pages_df, [UrlRule("allow", "net", "/fr/"), *URL_RULES], model=model
        )
        .orderBy("n")
        .collect()
    )
    assert rows[0::2] == rows[1::2]
    assert [(row.host, row.path, row.rule) for row in rows[::2]] == list(cases.values())
    assert [row.verdict for row in rows[::2] if row.rule] == [
        "allow",
        "block",
        "allow",
        "allow",
        "block",
    ]
    assert {(row.verdict in ("allow", "block"), row["_url"]) for row in rows} == {
        (True, "mine")
    }


def test_defaults_to_allow_without_training_examples(spark):
    pages_df = create_dataframe(spark, "url string", [("http://a.test/",)])
    assert values(filter_urls(pages_df, URL_RULES), "verdict reject_probability") == [
        ("allow", 0.5)
    ]
    assert filter_urls(pages_df.limit(0), URL_RULES).isEmpty()


def test_query_uses_no_python_udfs_and_rules_match_reference_sql(spark, tiny_data):
    verdicts_df = url_verdicts(spark, tiny_data)
    assert "Python" not in get_final_plan(verdicts_df)
    rule_matches_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        rule_matches_df.toArrow(), query_corpus(tiny_data, URL_RULE_MATCHES)
    )
