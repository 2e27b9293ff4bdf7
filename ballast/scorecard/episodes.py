"""Identify default episodes for exposure at default (EAD) and cure rate modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.functions.expressions import derive_columns, select_columns
from ballast.operators.totals import summarize

# Number of consecutive months without a bad flag required to cure a default.
CURE_MONTHS = 3
# Look-back window before a default for measuring drawdown of a card's undrawn limit.
LOOK_BACK_MONTHS = 12


def default_episodes(
    panel: DataFrame,
    cure_months: int = CURE_MONTHS,
    look_back_months: int = LOOK_BACK_MONTHS,
) -> DataFrame:
    """Return one row per application and ``episode``, which runs from a bad month to cure or the end of the history.

    ``prior_month`` is the earliest month in the look-back window that falls after any previous episode. For cards,
    ``ccf`` (credit conversion factor) is the percentage of that month's undrawn limit drawn by the time of default.
    All steps operate per application and reuse the panel's existing partitioning.
    """
    window_spec = "PARTITION BY application_id ORDER BY month_on_book"
    ever_bad_panel = derive_columns(
        panel, ever_bad="bool_or(bad) OVER (PARTITION BY application_id)"
    ).where("ever_bad")
    flagged = derive_columns(
        ever_bad_panel,
        clear=f"count_if(NOT bad) OVER ({window_spec} RANGE {cure_months - 1} PRECEDING) = {cure_months}",
        earlier=f"""collect_list(struct(report_month, balance, credit_limit, kind))
            OVER ({window_spec} RANGE BETWEEN {look_back_months} PRECEDING AND 1 PRECEDING)""",
    )
    # Each month that meets the cure condition ends a segment, so a segment has at most one episode and ends with it.
    segmented = derive_columns(
        flagged, stretch=f"count_if(clear) OVER ({window_spec}) - int(clear)"
    )
    segments = summarize(
        segmented,
        ["application_id", "stretch"],
        start="min_by(struct(report_month, balance, earlier), IF(bad, report_month, NULL))",
        end_month="max(report_month)",
        end_balance="max_by(balance, report_month)",
        cured="bool_or(clear)",
        bad_months="int(count_if(bad))",
    )
    episode_window = "OVER (PARTITION BY application_id ORDER BY end_month)"
    episodes = derive_columns(
        segments.where("bad_months > 0"),
        episode=f"row_number() {episode_window}",
        since=f"lag(end_month) {episode_window}",
    )
    prior_expr = "array_min(filter(start.earlier, month -> since IS NULL OR month.report_month > since))"
    undrawn_limit = "(prior.credit_limit - prior.balance)"
    with_exposure = derive_columns(
        derive_columns(episodes, prior=prior_expr),
        default_month="start.report_month",
        ead="start.balance",
        prior_month="prior.report_month",
        prior_balance="prior.balance",
        prior_limit="prior.credit_limit",
        ccf=f"IF(prior.kind = 'CARD' AND {undrawn_limit} > 0, 100 * (start.balance - prior.balance) / {undrawn_limit}, NULL)",
    )
    return select_columns(
        with_exposure,
        """application_id episode default_month end_month cured bad_months ead end_balance
        prior_month prior_balance prior_limit ccf""",
    )
