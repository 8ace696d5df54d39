"""Allow or block URLs by rules that are looked up by their rarest literal token.

Regular expressions are slow and rules are many, so each rule is filed under the
token of its text that the fewest URLs hold. The tokens of a URL fetch the few
rules that can fit, and only those run their expression. All steps are
built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamdex.sources.tables import PAGES, read_table

# Site rules name a host, which includes its subdomains, and the start of a path.
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# Pattern rules judge what no site rule does. * stands for any characters, ^ for a
# separator or the end, and ^*^ for one separator or more text between two. In front,
# || ties a rule to a host or its subdomains and | to a word of the host. A rule that
# starts with @@ is an exception, which no blocking rule overrides.
BETTING = """
|^casino^ |^casinos^ |^sportsbook^ |^sportsbooks^ |^bet^ |^bets^ |^betting^ |^bookmaker^ |^bookmakers^ |^gambling^ |^poker^ |^roulette^
|^blackjack^ |^baccarat^ |^jackpot^ |^jackpots^ |^freespins^ |^free^*^spins^ |^online^*^slots^ |^slots^*^online^ |^bingo^*^bonus^ |^lottery^*^win^
/casino/*bonus^ /free-spins/ /sportsbook/*signup^ /register/*^betting^bonus^
@@^casino^*^museum^ @@^gambling^help^ @@^gambling^addiction^ @@^gambling^commission^ @@|^bet^*^hebrew^
"""
ADVERTISING = """
|^ads^ |^ad^*^server^ |^ad^*^click^ |^ad^*^track^ |^ad^*^network^ |^ad^*^exchange^ |^adserver^ |^adservers^ |^adserv^ |^adservice^ |^adsystem^
|^adnetwork^ |^doubleclick^ |^popads^ |^popunder^ |^popunders^ |^clicktrack^ |^click^*^tracker^ |^email^*^tracker^ |^tracking^*^pixel^ |^spam^
|^link^*^farm^ |^affiliate^*^clicks^ /adserver/ ^adserver^ /adclick^ /popunder*.js^ /banners/*/click^ /ads/*.js^ /ads/*/banner*.gif^
/track/*/pixel.gif^ /tracking/pixel^ /pagead/ /beacon/*/collect.gif^
@@^anti^spam^ @@|^spam^*^filter^ @@|^spam^*^report^ @@|^ads^*^standards^
"""
ADULT = """
|^xxx^ |^porn^ |^porno^ |^pornos^ |^camgirls^ |^sexcam^ |^sexcams^ |^nude^*^cams^ |^nudes^ |^nsfw^ |^erotica^ |^hentai^ |^milf^ |^sex^*^cams^
|^sex^*^videos^ |^sex^*^dating^ |^adult^*^cams^ |^adult^*^videos^ |^adult^*^dating^ |^escort^*^service^ |^escorts^ |^hookup^ |^hookups^
/porn/*/video^ /xxx/*/video^ /sexcams/
@@^adult^education^ @@^adult^learning^ @@^adult^literacy^ @@^sex^education^ @@^porn^addiction^
"""
PHARMACY = """
|^cheap^*^pills^ |^cheap^*^meds^ |^buy^*^pills^ |^buy^*^meds^ |^discount^*^pills^ |^discount^*^meds^ |^online^*^pills^ |^pills^*^online^
|^meds^*^online^ |^buyviagra^ |^buycialis^ |^cheapmeds^ |^viagra^ |^cialis^ |^levitra^ |^kamagra^ ^buy^*^viagra^ ^buy^*^cialis^ ^buy^*^tramadol^
^buy^*^xanax^ ^buy^*^oxycontin^ ^no^prescription^*^pills^ ^without^prescription^*^order^
@@^viagra^*^study^ @@^cialis^*^study^
"""
MALWARE = """
|^warez^ |^keygen^ |^keygens^ |^serialz^ |^spyware^ |^nulled^*^scripts^ |^cracked^*^software^ |^free^*^cracks^ /warez/ /keygen*.exe^ /crack*.exe^
/keygens/*.zip^ /nulled/*.zip^ /wp-includes/*/signin.php^ /wp-content/*/verify-account^ ^account^suspended^*^login.php^ ^flash^player^*^update.exe^
@@^anti^spyware^ @@^spyware^*^removal^
"""
# Sites that write about all of these.
TRUSTED = "@@||wikipedia.org^ @@||wiktionary.org^ @@||debian.org^ @@||archive.org^ @@||gov^ @@||edu^"
PATTERN_RULES = tuple(
    ("allow", rule[2:]) if rule.startswith("@@") else ("block", rule)
    for rule in " ".join((BETTING, ADVERTISING, ADULT, PHARMACY, MALWARE, TRUSTED)).split()
)
TOKEN = "[a-z0-9]+"
EDGE = "(?:^|[^a-z0-9]|$)"
GAP = "[^a-z0-9](?:.*[^a-z0-9])?"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(f"({TOKEN})"), F.lit(1)))


def _quoted(text: Column) -> Column:
    return F.regexp_replace(text, r"([^A-Za-z0-9*^])", r"\\$1")


def rule_table(spark: SparkSession, site_rules=SITE_RULES, pattern_rules=PATTERN_RULES) -> DataFrame:
    """The rules as rows: rule, verdict, site, pattern (a regular expression) and literals.

    ``literals`` are tokens that every URL which fits must hold whole: those
    with a separator on either side in the rule's text.
    """
    rows = [F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"), F.lit(True).alias("site")) for v, r in site_rules]
    rows += [F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"), F.lit(False).alias("site")) for v, r in pattern_rules]
    if not rows:
        return spark.sql("SELECT '' AS rule, '' AS verdict, true AS site, '' AS pattern, array('') AS literals WHERE false")
    rule, slash = F.col("rule"), F.instr("rule", "/")
    site = F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.regexp_replace(rule, r"([^A-Za-z0-9])", r"\\$1"))
    body = F.replace(F.replace(_quoted(F.ltrim(rule, F.lit("|"))), F.lit("*"), F.lit(".*")), F.lit("^.*^"), F.lit("\n"))
    body = F.replace(F.replace(body, F.lit("^"), F.lit(EDGE)), F.lit("\n"), F.lit(GAP))
    in_host = F.concat(F.lit("^(?:[^/]*[^a-z0-9/])?"), F.substr(body, F.lit(len(EDGE) + 1)))
    pattern = F.when(rule.startswith("||"), F.concat(F.lit(r"^(?:[^/]*\.)?"), body)).when(rule.startswith("|^"), in_host).otherwise(body)
    # A token is whole if the characters next to it are neither * nor missing; a site rule's host may start the text.
    whole = F.regexp_extract_all(
        F.when(F.col("site"), F.concat(F.lit("/"), rule)).otherwise(rule), F.lit(rf"(?<=[^a-z0-9*])({TOKEN})(?=[^a-z0-9*])"), F.lit(1)
    )
    table = spark.range(1).select(F.inline(F.array(*rows)))
    return table.where(~F.col("site") | (slash > 0)).select(
        "rule", "verdict", "site", F.when(F.col("site"), site).otherwise(F.concat(F.lit("(?is)"), pattern)).alias("pattern"),
        F.array_distinct(whole).alias("literals"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    The longest fitting site rule decides and is named. Without one, the verdict
    is ``block`` if a blocking pattern rule fits and no exception does, else
    ``allow``; rule is then null. Allow wins between equal site rules. Null URLs and those
    without ``://`` have an empty host and path. Repeated rows stay repeated.
    Other columns of ``pages`` are not read.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    places = parts.select(F.concat("host", "path").alias("place"), F.concat("host", F.lit(" "), "path").alias("spaced"))
    held = places.select("place", F.explode(F.concat(_tokens(F.col("spaced")), F.array(F.lit("")))).alias("token"))

    # File each rule under its rarest literal; rules without one are tried on every URL.
    named = rules.select("rule", F.explode("literals").alias("token"))
    counts = held.join(named.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("uses"))
    rarest = (
        named.join(counts, "token", "left")
        .groupBy("rule")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token")).alias("rarest"))
    )
    index = rules.join(rarest, "rule", "left").select(
        F.coalesce("rarest.token", F.lit("")).alias("token"), "rule", "verdict", "site", "pattern"
    )

    rank = F.struct("site", F.when(F.col("site"), F.length("rule")).alias("size"), (F.col("verdict") == "allow").alias("lenient"), "rule", "verdict")
    fitting = held.join(index, "token").where(F.expr("place RLIKE pattern"))
    judged = fitting.groupBy("place").agg(F.max(rank).alias("best"))
    found = parts.withColumn("place", F.concat("host", "path")).join(judged, "place", "left")
    return found.select(
        "page_id", "host", "path", F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URLs of the ``pages`` table by the default rules."""
    return judge_urls(read_table(spark, root, PAGES), rule_table(spark))
