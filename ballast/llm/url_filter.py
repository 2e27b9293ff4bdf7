"""Allow or block URLs with hand-written rules, falling back to a model trained on the rule-labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_extract, translate

from ballast.functions.expressions import derive_columns, first_match, literal, is_in
from ballast.llm.tables import unique_column_name, text_or_empty
from ballast.llm.url_model import UrlModel

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for ``host`` and its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def condition(self) -> str:
        return f"endswith('.' || host, {literal('.' + self.host.lower())}) AND startswith(path, {literal(self.path)})"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``log_ratio``, ``reject_probability`` and ``verdict`` to every row.

    Columns of those names are replaced. The longest rule that fits decides, and among equally long ones a block. Where
    none fits, ``rule`` is null and the URL is blocked if its probability exceeds ``block_above``. Without a ``model``,
    one is fitted to the pages that the rules decide.

    A URL that is null or lacks ``://`` has an empty host and path. A very long URL is scored whole, repeated rows get
    the same verdict, and an empty table stays empty.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is 'allow' or 'block'")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    url = text_or_empty(url_column)
    temp_column = unique_column_name(pages, "_address")
    url_parts = {
        temp_column: url,
        "host": translate(
            regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ),
        "path": regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
    }
    tagged_df = derive_columns(
        pages.withColumns(url_parts),
        rule=first_match(((r.condition, r.name) for r in sorted_rules), "string(NULL)"),
    )
    is_blocked = f"IF(rule IS NULL, NULL, {is_in('rule', (r.name for r in sorted_rules if r.verdict == 'block'))})"
    scored_df = (
        (model or UrlModel.fit(tagged_df, expr(is_blocked), temp_column))
        .score(tagged_df, temp_column)
        .drop(temp_column)
    )
    return derive_columns(
        scored_df,
        verdict=f"IF(coalesce({is_blocked}, reject_probability > {block_threshold}), 'block', 'allow')",
    )
