"""Runnable jobs: each reads the tables of one folder and returns its result.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the saved
tables ``sub``, ``num``, ``pre``, ``tag``, ``roster`` and ``prices`` as
``<name>.parquet``. Jobs that save tables write them under the session's
shared work folder (see :mod:`filingframe.session`) and return the result
read back from what they wrote, so downstream work starts from stored data
rather than from the whole lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingframe.functions.dates import parse_compact_date, quarter_end
from filingframe.operators import (
    approx,
    calendar_revenue,
    concepts,
    explore,
    facts,
    filings,
    history,
    membership,
    prices,
    quality,
    quarters,
    revenue,
    statements,
    subtotals,
    synonyms,
    trends,
)
from filingframe.plans import report
from filingframe.plans.saved import open_table, save_table
from filingframe.session import fresh_dir, settings
from filingframe.sources.tables import Tables, save_and_reload

FORMS = facts.ANNUAL_AND_QUARTERLY


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _current_quarterly(t: Tables) -> DataFrame:
    return facts.quarterly_facts(t.num, t.sub)


def _current_annual(t: Tables) -> DataFrame:
    return facts.annual_facts(t.num, t.sub)


def _latest_quarterly_rows(t: Tables) -> DataFrame:
    return facts.latest_version(facts.quarterly_candidates(t.num, t.sub))


def _revenue_facts(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Current quarterly and annual facts of the revenue concepts, from one pass over the numbers.

    The few rows of these concepts are written once, as a series uses them several times.
    """
    rows = history.dated_facts(t.num.filter(F.col("tag").isin(*revenue.REVENUE_TAGS)), t.sub)
    latest = facts.latest_version(rows, (*facts.FACT_KEY, "qtrs")).select(*facts.FACT_COLUMNS, "qtrs")
    saved = save_and_reload(latest, fresh_dir(t.spark, "revenue_facts"))
    return saved.filter("qtrs = 1").drop("qtrs"), saved.filter("qtrs = 4").drop("qtrs")


def _clean_series(t: Tables) -> DataFrame:
    return revenue.revenue_series(*_revenue_facts(t), "clean")


class _Members(Tables):
    """The tables with filings restricted to roster companies.

    Current facts and revenue series are computed per company, so dropping
    other companies' filings before the numbers are joined gives the same
    rows for members while every shuffle carries only index members.
    """

    def __getattr__(self, name: str) -> DataFrame:
        df = super().__getattr__(name)
        if name == "sub":
            members = super().__getattr__("roster").select("cik")
            return df.join(members, "cik", "left_semi")
        return df


def _members(spark: SparkSession, tables_dir: str) -> Tables:
    return _Members(spark, tables_dir)


# ---- dates and calendar -------------------------------------------------------

def parse_fact_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct stored fact date as a calendar date and quarter end."""
    return filings.fact_dates(_t(spark, tables_dir).num)


def quarter_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense quarter ends spanned by the filings' reporting periods."""
    return filings.period_calendar(_t(spark, tables_dir).sub)


def batch_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each filing's filed quarter label checked against its delivery batch."""
    return filings.batch_labels(_t(spark, tables_dir).sub)


def previous_quarter_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month ends three, six and nine months before each filing's period."""
    return filings.previous_quarter_ends(_t(spark, tables_dir).sub)


# ---- filings ---------------------------------------------------------------

def filing_lag_by_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from period end to filing, summarised per form."""
    return filings.filing_lag_by_form(_t(spark, tables_dir).sub)


def late_filings(spark: SparkSession, tables_dir: str, max_days: int = 120) -> DataFrame:
    """Filings filed more than ``max_days`` after their period end."""
    return filings.late_filings(_t(spark, tables_dir).sub, max_days)


def company_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact name of each company with first and last use."""
    return filings.company_name_history(_t(spark, tables_dir).sub)


def filings_per_batch_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings, companies and numbers per delivery batch and form."""
    t = _t(spark, tables_dir)
    return filings.filings_per_batch_form(t.sub, t.num)


def amendment_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each amendment with its original and the delay between them."""
    return filings.amendment_lag(_t(spark, tables_dir).sub)


def filings_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filings per reported period, all forms."""
    return explore.filings_per_period(_t(spark, tables_dir).sub)


def facts_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported numbers per period of the carrying filing."""
    t = _t(spark, tables_dir)
    return explore.facts_per_period(t.num, t.sub)


# ---- current facts ---------------------------------------------------------------

def quarterly_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the current quarterly facts as the table `quarterly_facts` and return them."""
    return save_table(_current_quarterly(_t(spark, tables_dir)), "quarterly_facts", out_dir)


def annual_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the current annual facts as the table `annual_facts` and return them."""
    return save_table(_current_annual(_t(spark, tables_dir)), "annual_facts", out_dir)


def quarterly_facts_with_amendments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest one-quarter numbers when amended reports count too."""
    t = _t(spark, tables_dir)
    return facts.quarterly_facts(
        t.num, t.sub, facts.WITH_AMENDMENTS,
        ("cik", "name", "tag", "ddate", "value", "period", "form", "footnote"))


def latest_fact_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest filing period and row count per company, concept and date."""
    t = _t(spark, tables_dir)
    return facts.latest_period(facts.quarterly_candidates(t.num, t.sub))


def restatement_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest period holds several rows."""
    return facts.restatement_ties(_latest_quarterly_rows(_t(spark, tables_dir)))


def quarterly_facts_one_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest one-quarter numbers with ties broken: one row per key."""
    t = _t(spark, tables_dir)
    cands = facts.quarterly_candidates(t.num, t.sub).filter(F.col("period").isNotNull())
    order = [F.col("period").desc(), F.col("value").desc_nulls_last(),
             F.col("name").desc_nulls_last(), F.col("footnote").desc_nulls_last()]
    return (facts.first_per_key(cands, facts.FACT_KEY, order)
            .select("cik", "tag", "ddate", "name", "value", "period", "footnote"))


def find_companies(spark: SparkSession, tables_dir: str, text: str = "MERIDIAN") -> DataFrame:
    """Company ids whose filing name contains ``text``."""
    return facts.find_entities(_t(spark, tables_dir).sub, text)


def company_net_income(spark: SparkSession, tables_dir: str,
                       text: str = "MERIDIAN CONSOLIDATED") -> DataFrame:
    """Latest quarterly net income of the smallest company id whose name holds ``text``."""
    t = _t(spark, tables_dir)
    company = facts.find_entities(t.sub, text).agg(F.min("cik").alias("cik"))
    return (facts.entity_metric(t.num, t.sub, company, ("NetIncomeLoss", "ProfitLoss"))
            .select("tag", "ddate", "period", "value"))


def restatement_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reported values of numbers reported at several periods."""
    t = _t(spark, tables_dir)
    cands = facts.quarterly_candidates(t.num, t.sub).filter(F.col("period").isNotNull())
    return facts.restatement_changes(cands)


def restatements_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company: numbers, numbers reported again, and those that changed."""
    t = _t(spark, tables_dir)
    cands = facts.quarterly_candidates(t.num, t.sub).filter(F.col("period").isNotNull())
    return facts.restatements_per_company(cands)


def balance_sheet_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest assets, liabilities and equity per company and date."""
    t = _t(spark, tables_dir)
    return trends.balance_sheet_snapshot(t.num, t.sub)


def fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a current fact had over time, with when it was known."""
    t = _t(spark, tables_dir)
    return history.fact_history(history.dated_facts(t.num, t.sub))


def single_quarter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-quarter values of every concept, differenced from longer spans where not reported."""
    t = _t(spark, tables_dir)
    return quarters.single_quarter_values(quarters.money_amounts(t.num, t.sub))


def company_quarter_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the panel of revenue, income, cash flows and balance sheet per company and quarter."""
    t = _t(spark, tables_dir)
    flows = quarters.money_amounts(t.num, t.sub).filter(
        F.col("tag").isin(*(tag for tags in quarters.FLOWS.values() for tag in tags)))
    panel = quarters.company_quarter_panel(_clean_series(t), quarters.single_quarter_values(flows),
                                           trends.balance_sheet_snapshot(t.num, t.sub))
    return save_table(panel, "company_quarter_panel", out_dir)


# ---- revenue series ------------------------------------------------------------

def preferred_revenue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rows of the best listed tag per company and quarter, all rows kept."""
    return revenue.preferred_revenue_rows(_current_quarterly(_t(spark, tables_dir)), "study")


def preferred_revenue_rows_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One revenue row per company and quarter by tag priority."""
    return revenue.preferred_revenue_rows(_current_quarterly(_t(spark, tables_dir)), "clean")


def missing_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interior quarters without reported revenue."""
    rows = revenue.preferred_revenue_rows(_current_quarterly(_t(spark, tables_dir)))
    return revenue.missing_quarters(rows)


def _derived(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    t = _t(spark, tables_dir)
    quarterly, annual = _revenue_facts(t)
    reported = revenue.preferred_revenue_rows(quarterly, mode)
    annual = revenue.annual_revenue_rows(annual, mode)
    return revenue.derive_quarters(reported, annual, mode)


def derived_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap quarters derived from annual totals, counted by rows."""
    return _derived(spark, tables_dir, "study")


def derived_quarters_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap quarters derived from the best annual total, one per quarter."""
    return _derived(spark, tables_dir, "clean")


def revenue_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and derived revenue of every company, counted by rows."""
    t = _t(spark, tables_dir)
    return revenue.revenue_series(*_revenue_facts(t), "study")


def revenue_series_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reported or derived revenue value per company and quarter."""
    return _clean_series(_t(spark, tables_dir))


def revenue_scale_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue filed in the wrong unit; saves the series rebuilt from corrected values."""
    t = _t(spark, tables_dir)
    return report.revenue_scale_errors(t.num, t.sub, out_dir)


def trailing_three_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and strict sum over the three quarters before each quarter of the span."""
    rows = revenue.preferred_revenue_rows(_current_quarterly(_t(spark, tables_dir)))
    return revenue.trailing_quarters(rows, 3)


def series_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last revenue quarter per company with present and missing counts."""
    rows = revenue.preferred_revenue_rows(_current_quarterly(_t(spark, tables_dir)))
    return revenue.series_span(rows)


def trailing_twelve_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-quarter revenue totals from the clean series."""
    return trends.trailing_twelve_months(_clean_series(_t(spark, tables_dir)))


def revenue_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth over the same quarter a year earlier."""
    return trends.yoy_growth(_clean_series(_t(spark, tables_dir)))


def revenue_tag_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each listed revenue tag is chosen."""
    chosen = revenue.preferred_revenue_rows(_current_quarterly(_t(spark, tables_dir)), "clean")
    return trends.tag_usage(chosen)


def revenue_tag_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of the chosen revenue tag between consecutive reported quarters."""
    chosen = revenue.preferred_revenue_rows(_current_quarterly(_t(spark, tables_dir)), "clean")
    return trends.tag_switches(chosen)


def sector_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly revenue totals per industry code."""
    t = _t(spark, tables_dir)
    return trends.sector_totals(_clean_series(t), t.sub)


def annual_quarter_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual revenue totals against the sum of their four quarters."""
    t = _t(spark, tables_dir)
    annual_best = revenue.annual_revenue_rows(_current_annual(t), "clean")
    return trends.annual_reconciliation(annual_best, _clean_series(t))


def net_margin_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly net income over clean revenue per company."""
    t = _t(spark, tables_dir)
    quarterly = _current_quarterly(t)
    series = revenue.revenue_series(quarterly, _current_annual(t), "clean")
    return trends.net_margin(series, trends.quarterly_net_income(quarterly))


def revenue_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line revenue trend per company and next quarter's forecast."""
    return trends.trend_forecast(_clean_series(_t(spark, tables_dir)))


# ---- index membership ---------------------------------------------------------------

def index_members_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members at every quarter end of the analysis range."""
    return membership.members_at(_t(spark, tables_dir).roster)


def patch_roster(spark: SparkSession, tables_dir: str, cik: int = 1000730,
                 column: str = "end_date", value: dt.date = dt.date(2015, 3, 19)) -> DataFrame:
    """The parsed roster with one company's column overwritten."""
    return membership.patch_roster(_t(spark, tables_dir).roster, cik, column, value)


def saved_index_totals(spark: SparkSession, tables_dir: str, cik: int = 1000730,
                       end_date: dt.date = dt.date(2015, 3, 19),
                       start: dt.date = membership.ANALYSIS_START,
                       end: dt.date = membership.ANALYSIS_END) -> DataFrame:
    """Index revenue from the saved current facts, with one company's membership end corrected.

    Reads the tables that `quarterly_facts` and `annual_facts` saved, and of the folder
    only the roster. The correction decides who is a member at a date; the series counts
    a company's facts as the uncorrected roster does.
    """
    roster = membership.parse_roster(_t(spark, tables_dir).roster)
    series = membership.member_revenue_series(
        open_table(spark, "quarterly_facts"), open_table(spark, "annual_facts"), roster)
    corrected = membership.patch_roster(_t(spark, tables_dir).roster, cik, "end_date", end_date)
    return membership.index_total(series, corrected, spark, "study", start, end)


def corrected_index_totals(spark: SparkSession, tables_dir: str, cik: int = 1000730,
                           end_date: dt.date = dt.date(2015, 3, 19)) -> DataFrame:
    """Save the current facts, then total index revenue over a corrected roster in a new session."""
    quarterly_facts(spark, tables_dir)
    annual_facts(spark, tables_dir)
    return saved_index_totals(spark.newSession(), tables_dir, cik, end_date)


def member_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quarterly facts of roster companies, once per roster row."""
    t = _members(spark, tables_dir)
    return (membership.join_roster(_current_quarterly(t), t.roster, "study")
            .select("cik", "name", "tag", "ddate", "value", "period", "member_name",
                    "start_text", "end_text"))


def member_facts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quarterly facts of roster companies, each once."""
    t = _members(spark, tables_dir)
    return membership.join_roster(_current_quarterly(t), t.roster, "clean")


def point_in_time_member_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean revenue rows where the company was a member at that quarter end."""
    t = _members(spark, tables_dir)
    return (membership.join_members_at(_clean_series(t), t.roster, "clean")
            .select("cik", "quarter_end", "tag", "value", "is_derived"))


def index_revenue_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter end, revenue over index members in the study's counting."""
    t = _members(spark, tables_dir)
    series = membership.member_revenue_series(*_revenue_facts(t), t.roster)
    return membership.index_total(series, t.roster, spark, "study")


def index_revenue_totals_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter end, revenue over index members, each member once."""
    t = _members(spark, tables_dir)
    return membership.index_total(_clean_series(t), t.roster, spark, "clean")


def index_revenue_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean index revenue totals as they looked after each delivery batch."""
    t = _members(spark, tables_dir)
    by_batch = history.revenue_by_batch(history.dated_facts(t.num, t.sub))
    return history.index_vintages(history.revenue_vintages(by_batch), t.roster, _t(spark, tables_dir).sub)


def calendar_index_revenue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save every company's revenue per true calendar quarter and total it over the index members."""
    t = _t(spark, tables_dir)
    series = calendar_revenue.dated_revenue(*_revenue_facts(t))
    per_company = save_table(calendar_revenue.calendar_revenue(series), "calendar_revenue", out_dir)
    return calendar_revenue.calendar_index_revenue(per_company, t.roster)


def index_net_income_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter end, net income over the index members at that date."""
    t = _members(spark, tables_dir)
    ni = facts.latest_version(
        facts.quarterly_candidates(t.num, t.sub).filter(F.col("tag") == "NetIncomeLoss"))
    day = parse_compact_date("ddate")
    rows = ni.filter(day.isNotNull()).withColumn("quarter_end", quarter_end(day))
    one = facts.first_per_key(rows, ("cik", "quarter_end"),
                              [F.col("ddate").desc(), F.col("value").desc_nulls_last()])
    totals = membership.index_total(one.select("cik", "quarter_end", "value"), t.roster,
                                    spark, "clean")
    return totals.select("quarter_end", "total", "total_known",
                         F.col("n_facts").alias("n_reporting"), "n_null")


def index_member_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's share of the index's known revenue per quarter end.

    The known total is a window sum over the quarter's member rows, so the
    series is computed once; a quarter holds one row per member.
    """
    t = _members(spark, tables_dir)
    rows = membership.join_members_at(_clean_series(t), t.roster, "clean")
    known = F.sum("value").over(Window.partitionBy("quarter_end"))
    share = F.when(known != 0, F.col("value").cast("double") / known.cast("double"))
    return rows.select("quarter_end", "cik", F.col("value").cast(revenue.AMOUNT).alias("value"),
                       share.alias("share"))


# ---- statements ---------------------------------------------------------------------

def income_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every filing's income statement with current-quarter numbers."""
    t = _t(spark, tables_dir)
    return statements.income_statements(t.sub, t.pre, t.num)


def full_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All statement lines joined to all numbers of their concept."""
    t = _t(spark, tables_dir)
    return statements.full_statements(t.pre, t.num)


def first_filing_statement(spark: SparkSession, tables_dir: str, cik: int = 1000730) -> DataFrame:
    """Income statement of a company's first filing for its latest period."""
    t = _t(spark, tables_dir)
    return statements.statement_for(t.sub, t.pre, t.num, cik)


def member_revenue_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster companies' statement lines about revenue."""
    t = _t(spark, tables_dir)
    return statements.member_lines(t.roster, t.sub, t.pre, "revenue")


def statement_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that add up to a total by the company's own rules, with the difference where they don't."""
    t = _t(spark, tables_dir)
    # Rows dealt out by filing stay where they are for joins on the filing and more.
    with settings(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        columns = save_and_reload(subtotals.statement_columns(t.pre, t.num, t.sub), fresh_dir(spark, "statement_columns"))
    return subtotals.statement_subtotals(columns)


def statement_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and filings per delivery batch and statement type."""
    t = _t(spark, tables_dir)
    return statements.statement_line_counts(t.pre, t.sub)


# ---- concepts and checks -----------------------------------------------------------

def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct definitions and standard-taxonomy rows of the concept table."""
    return explore.tag_stats(_t(spark, tables_dir).tag)


def revenue_tag_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-heading 2018 standard concepts named with Revenue."""
    return explore.search_tags(_t(spark, tables_dir).tag, "Revenue", ("gaap", "2018"))


def filer_concept_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard concept closest to each filer's own concept, by the words of their labels."""
    return concepts.filer_concept_matches(_t(spark, tables_dir).tag)


def custom_tag_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing, the share of numbers using the filer's own concepts."""
    return explore.custom_tag_share(_t(spark, tables_dir).num)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct rows of the four raw tables."""
    t = _t(spark, tables_dir)
    parts = [explore.table_counts("sub", t.sub), explore.table_counts("num", t.num),
             explore.table_counts("pre", t.pre), explore.table_counts("tag", t.tag, ("batch",))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_raw_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw numbers with their copy counts."""
    return quality.dedupe_rows(_t(spark, tables_dir).num, quality.NUM_COLUMNS)


def duplicate_fact_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, numbers delivered more than once as identical lines."""
    t = _t(spark, tables_dir)
    return quality.duplicate_fact_report(t.num, t.sub)


def validate_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the checked numbers as the table `validated_facts`; return the quarantine with reasons.

    Accepted and quarantined rows are written in one pass to a folder each, so that readers
    of either never touch the other.
    """
    t = _t(spark, tables_dir)
    checked = quality.validate_facts(t.num, t.sub).withColumn("accepted", F.col("reason").isNull())
    saved = save_table(checked, "validated_facts", out_dir, ["accepted"])
    return saved.filter(~F.col("accepted")).drop("accepted")


# ---- prices ------------------------------------------------------------------------

def net_income_series(spark: SparkSession, tables_dir: str,
                      start: dt.date = membership.ANALYSIS_START) -> DataFrame:
    """Quarterly net income of roster companies from ``start``, numbered per company."""
    t = _members(spark, tables_dir)
    return trends.metric_series(_current_quarterly(t), t.roster, "NetIncomeLoss", start)


def close_series(spark: SparkSession, tables_dir: str,
                 start: dt.date = membership.ANALYSIS_START,
                 end: dt.date = membership.ANALYSIS_END) -> DataFrame:
    """Daily closes of all symbols over the analysis range."""
    return prices.close_series(_t(spark, tables_dir).prices, None, start, end)


def quarter_end_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's last close per calendar quarter."""
    return prices.quarter_end_closes(_t(spark, tables_dir).prices)


def quarterly_price_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter-over-quarter returns from quarter-end closes."""
    return prices.quarterly_price_returns(_t(spark, tables_dir).prices)


def index_revenue_vs_level(spark: SparkSession, tables_dir: str,
                           symbol: str = "^ZCOMP") -> DataFrame:
    """Clean index revenue totals per quarter end beside the index level's close."""
    t = _members(spark, tables_dir)
    totals = membership.index_total(_clean_series(t), t.roster, spark, "clean")
    return prices.revenue_beside_level(totals, t.prices, symbol)


# ---- approximate summaries ------------------------------------------------------------

def approx_distinct_tags_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct concepts per delivery batch."""
    t = _t(spark, tables_dir)
    return approx.approx_distinct_tags_per_batch(t.num, t.sub)


def approx_filing_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile filing lag per form."""
    return approx.approx_lag_quantiles(_t(spark, tables_dir).sub)


def approx_top_tags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most reported concepts."""
    return approx.top_tags(_t(spark, tables_dir).num, k)


# ---- end to end -----------------------------------------------------------------

def index_revenue_report(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The whole index study: saved current facts, member series and quarterly totals."""
    t = _t(spark, tables_dir)
    return report.index_revenue_report(spark, t.num, t.sub, t.roster, out_dir)


def revenue_tag_synonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concepts that carry revenue for companies reporting no listed revenue concept."""
    t = _t(spark, tables_dir)
    return synonyms.revenue_synonyms(_current_quarterly(t), t.num)
