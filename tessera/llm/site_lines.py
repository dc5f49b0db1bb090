"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import stored
from tessera.llm.near_duplicates import near_duplicates
from tessera.session import run_folder

RATIO, LEAST_PAGES = 0.08, 2
#: Lines under this many characters meet by chance; they must stand on one page more.
SHORT_LINE = 12
#: Near copies, and the rows of a band that find nearly all pairs at this similarity.
COPY_PERCENT, COPY_ROWS = 80, 10

#: Character references of HTML that are written out; "amp" comes last, so nothing is decoded twice.
ENTITIES = {"nbsp": " ", "copy": "©", "quot": '"', "apos": "'", "#39": "'", "lt": "<", "gt": ">", "amp": "&"}


def html_lines(html: Column) -> Column:
    """Visible text of a web page, one line for each block element."""
    text = F.regexp_replace(html, r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)", "\n")
    text = F.regexp_replace(text, r"(?i)</?+(?:a|b|i|u|em|strong|span|code|small|sup|sub)(?:\s[^>]*+)?>", "")
    text = F.regexp_replace(text, r"<[^>]*+>", "\n")
    plain = text
    for name, sign in ENTITIES.items():
        plain = F.replace(plain, F.lit(f"&{name};"), F.lit(sign))
    return F.when(text.contains("&"), plain).otherwise(text)


def host_of(url: Column) -> Column:
    """Host name of a URL in lower case, without user and port."""
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def _line_keys(text: Column) -> Column:
    """Keys of the different lines, without outer blanks; blank lines have none."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.trim(x))
    return F.array_distinct(F.transform(F.filter(lines, lambda x: x != ""), _key))


def _key(line: Column) -> Column:
    """A line of fewer than 32 characters stands for itself, a longer one is named by the 32 digits of its MD5 hash.

    Spark looks up strings by hash, whereas it compares structs pair by pair.
    """
    return F.when(F.length(line) < 32, line).otherwise(F.md5(line))


def _frequent(counts: DataFrame, totals: DataFrame, ratio: float, least_pages: int, path: str) -> DataFrame:
    """The keys that stand on more than ``ratio`` of a site's pages, as one list for each site.

    Stored, so that nothing but a shuffle stands between the pages and the join with
    these lists, and adaptive execution can split a site of any size.
    """
    many = counts.where(F.col("_n") >= least_pages + (F.length("_key") < SHORT_LINE).cast("int")).join(totals, "_site")
    many = many.where(F.col("_n") > ratio * F.col("_pages"))
    return stored(many.groupBy("_site").agg(F.collect_list("_key").alias("_drop")), path)


def _copies_counted_once(own: DataFrame, frequent: DataFrame, totals: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """Pages that hold each frequent line, and pages of each site, with a group of near copies as one page.

    Only pages with a frequent line are compared; no other page counts for one.
    """
    spark = own.sparkSession
    shared = own.join(frequent, "_site").withColumn("_keys", F.array_intersect("_keys", "_drop")).where(F.size("_keys") > 0)
    # Stored, since the numbers only name the same rows as long as nothing is computed again.
    shared = stored(shared.select(F.monotonically_increasing_id().alias("doc_id"), "_site", "_text", "_keys"), f"{run}/shared")
    groups = near_duplicates(spark, shared.select("doc_id", F.col("_text").alias("text")), percent=COPY_PERCENT, rows=COPY_ROWS)
    grouped = stored(shared.drop("_text").join(groups.select("doc_id", "component_id"), "doc_id"), f"{run}/grouped")
    keys = grouped.select("_site", "component_id", F.explode("_keys").alias("_key")).distinct()
    spare = grouped.groupBy("_site", "component_id").agg((F.count("*") - 1).alias("_spare"))
    spare = spare.groupBy("_site").agg(F.sum("_spare").alias("_spare"))
    pages = totals.join(spare, "_site").select("_site", (F.col("_pages") - F.col("_spare")).alias("_pages"))
    return keys.groupBy("_site", "_key").agg(F.count("*").alias("_n")), pages


def drop_site_lines(pages: DataFrame, site: str, text: str, ratio: float = RATIO,
                    least_pages: int = LEAST_PAGES) -> DataFrame:
    """Drop from column ``text`` the lines that more than ``ratio`` of a site's pages contain.

    ``site`` names the column that pages are grouped by. A line must stand on at
    least ``least_pages`` pages, since a single one repeats nothing; from there on
    the ratio decides, on small sites too. Near copies (80 % of
    their five-word shingles) count as one page: what only they share is their
    content, which stays whole for a later removal of copies. A page that holds
    nothing but frequent lines is left as it is too, as are pages without a site
    and null texts. Rows, their number and the other columns do not change.

    Lines are counted per site and key with partial sums before the shuffle, and
    the frequent ones again without copies. The lines to drop are at most (lines
    a page / ratio) for each site.
    """
    run = run_folder(pages.sparkSession, "site-lines")
    site = F.col(f"`{site}`")
    own = pages.select(site.alias("_site"), F.col(f"`{text}`").alias("_text"), _line_keys(F.col(f"`{text}`")).alias("_keys"))
    own = own.where("_site is not null")
    totals = own.groupBy("_site").agg(F.count("*").alias("_pages"))
    counts = own.select("_site", F.explode("_keys").alias("_key")).groupBy("_site", "_key").agg(F.count("*").alias("_n"))
    frequent = _frequent(counts, totals, ratio, least_pages, f"{run}/frequent")
    frequent = _frequent(*_copies_counted_once(own, frequent, totals, run), ratio, least_pages, f"{run}/dropped")
    # The page travels as one column, so its columns may have any names.
    joined = pages.select(site.alias("_site"), F.struct("*").alias("_page")).join(frequent, "_site", "left")
    whole = F.col("_page")[text]
    kept = F.filter(F.split(whole, "\n"), lambda x: ~F.array_contains("_drop", _key(F.trim(x))) | (F.trim(x) == ""))
    # A column of its own, or Spark would filter the lines once for the check and once for the result.
    joined = joined.withColumn("_left", F.when(F.col("_drop").isNotNull(), F.array_join(kept, "\n")))
    # Trimming stops at the first letter, so a page is not read again to see that something is left.
    cleaned = F.when(F.btrim("_left", F.lit(" \n")) != "", F.col("_left")).otherwise(whole)
    return joined.select(*((cleaned if x == text else F.col("_page")[x]).alias(x) for x in pages.columns))
