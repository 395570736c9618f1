"""Judge URLs by rules and, where none fits, by logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.session import new_workdir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASHED_FEATURES = 1 << 14
# Names of made-up sites, each with a page of theirs, that teach the model what to block: gambling, pills, adult pages,
# pirated copies, quick loans, fake goods, link farms and advertising.
BLOCKED_SITES = """
online-casino bonus-codes|casino-royal free-spins|slots-jackpot play-now|poker-room join-bonus|sports-betting odds
bet-tips sure-wins|roulette-win strategy-secret|bingo-bonus deposit|kasino-spiele freispiele|apuestas-gratis bono
paris-sportifs bonus|lotto-winner claim-prize|cheap-viagra order-now|cialis-online no-prescription|pharmacy-discount buy-pills
diet-pills lose-weight-fast|miracle-cure buy-now|steroids-shop cheap|generic-meds discount|potenzmittel rezeptfrei
adult-videos free-xxx|xxx-tube hot|sex-cams live-girls|porn-movies hd|escort-girls city|nude-pics gallery|hot-singles meet-tonight
erotik-chat live|webcam-sexy models|torrent-movies download-free|warez-cracks keygen|serial-keys crack|free-mp3-download full-album
nulled-scripts download|streaming-gratis film-completo|payday-loans apply-now|fast-cash no-credit-check|bad-credit-loan instant
kredit-sofort ohne-schufa|bitcoin-doubler invest|crypto-profit guaranteed|forex-robot make-money|make-money-fast from-home
get-rich-quick secret|replica-watches cheap-rolex|fake-handbags outlet|cheap-jerseys wholesale|designer-outlet discount-sale
buy-followers instagram|buy-backlinks seo-rank|link-farm directory-submit|seo-spam keywords|article-spinner free
traffic-exchange clicks|ad-server banner|adserver click-track|ads-network popunder|click-tracker redirect|popup-ads campaign
affiliate-offers promo|free-gift-card survey|win-iphone claim-now|free-prize congratulations|essay-writing-service buy-essay
fake-diploma buy-online|hacked-accounts cheap|spy-phone-app track|psychic-reading free-minutes|doorway-pages keyword-list
"""
# Likewise ordinary sites of many kinds, in several languages.
ORDINARY_SITES = """
city-library catalogue|daily-news politics|morning-post world|university-press journals|physics-department research
history-museum exhibitions|art-gallery collection|national-archive records|weather-service forecast|primary-school timetable
public-health vaccination|hospital-north departments|dental-clinic appointments|county-council minutes|parliament debates
railway-timetable stations|airport-info departures|bus-routes map|travel-notes lisbon|mountain-hikes trail-guide|camping-lakes sites
garden-club roses|vegetable-patch tomatoes|home-cooking lentil-soup|bread-baking sourdough|wine-cellar regions|coffee-roaster about
bird-watching species|wildlife-trust otters|horse-riding lessons|dog-training puppies|fishing-club rivers|beekeeping hives
football-league results|chess-society openings|running-group marathon|swimming-pool hours|cycling-tours routes|yoga-studio classes
orchestra-hall concerts|folk-music archive|film-review drama|theatre-company tickets|poetry-corner sonnets|book-reviews novels
linux-handbook install|python-guide functions|open-source projects|database-manual queries|web-standards reference|math-forum algebra
chemistry-notes acids|astronomy-today planets|geology-field rocks|economics-blog inflation|law-review contracts|philosophy-essays ethics
language-course grammar|dictionary-online words|translation-help idioms|job-market vacancies|small-business taxes|bank-branch contact
insurance-advice claims|legal-aid tenants|building-materials bricks|carpenter-workshop tables|plumbing-tips taps|electric-cars charging
bicycle-repair brakes|camera-lenses tests|phone-support settings|furniture-maker chairs|shoe-shop sizes|toy-store puzzles
children-stories dragon|parents-forum sleep|church-parish services|volunteer-centre help|charity-kitchen donate|youth-club events
stadtbibliothek katalog|tageszeitung wirtschaft|gemeinde-rat sitzungen|volkshochschule kurse|wanderwege alpen|kochrezepte suppen
heimatverein geschichte|krankenhaus abteilungen|naturschutz vereine|buchhandlung neuheiten|bibliotheque-municipale horaires
journal-local actualites|recettes-maison potages|mairie-village conseil|musee-histoire visites|jardin-botanique plantes
universite-lettres cours|biblioteca-central libros|noticias-diarias cultura|cocina-casera sopas|ayuntamiento agenda
museo-arte salas|escuela-musica horarios|senderismo rutas|ciencia-abierta articulos|personal-diary october|family-tree ancestors
"""
# Both kinds of site get the same hosts and paths around their names, so that only the names tell them apart.
URL_FORMS = ("https://www.{site}.example.com/{page}", "http://{site}.example.org/en/{page}", "https://m.{site}.example.net/{page}.html")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both are empty without `://`, or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small table of labelled URLs that comes with the library: url, label (1 blocks)."""
    lists = [F.struct(F.lit(text.strip()).alias("sites"), F.lit(label).alias("label")) for text, label in ((BLOCKED_SITES, 1.0), (ORDINARY_SITES, 0.0))]
    sites = spark.range(1).select(F.inline(F.array(*lists))).select(F.explode(F.split("sites", r"[|\n]")).alias("site"), "label")
    forms = sites.select(F.split("site", " ").alias("names"), "label", F.explode(F.array(*map(F.lit, URL_FORMS))).alias("form"))
    named = F.replace(F.replace("form", F.lit("{site}"), F.col("names")[0]), F.lit("{page}"), F.col("names")[1])
    return forms.select(named.alias("url"), "label")


def _with_grams(urls: DataFrame) -> DataFrame:
    """Add the character n-grams of host and path, marked by the part that they come from."""
    grams = [
        F.expr(f"transform(sequence(1, greatest(length({part}) + 3 - {n}, 1)), i -> concat('{part[1]}', substring(concat('^', {part}, '$'), i, {n})))")
        for part in ("_host", "_path")
        for n in (3, 4)
    ]
    host, path = split_url(F.col("url"))
    return urls.withColumns({"_host": host, "_path": path}).withColumn("_grams", F.concat(*grams))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit logistic regression to a small table of url and label (1 blocks), which needs both labels."""
    hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=HASHED_FEATURES, binary=True)
    model = LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_blocks", regParam=0.01, maxIter=30)
    # A fitted model holds its session, which tasks cannot take once it has observed a write; a stored one does not.
    path = new_workdir(labelled.sparkSession, "url-model")
    Pipeline(stages=[hashed, model]).fit(_with_grams(labelled)).save(path)
    return PipelineModel.load(path)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], model: PipelineModel) -> DataFrame:
    """Allow or block every URL.

    A rule is (verdict, host, path).  It fits its host and all subdomains where the URL's path starts with
    the rule's; of several the longest decides.  Other URLs get the model's verdict.

    Takes `page_id` and `url`; other columns are ignored.  Returns one row per input row: page_id, host, path,
    rule (host and path of the deciding rule, else null) and verdict.  A null url, or one without `://`, has
    an empty host and path, which no rule fits and the model judges.
    """
    scored = model.transform(_with_grams(pages.select("page_id", "url")))
    ordered = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [(F.concat(F.lit("."), "_host").endswith("." + host) & F.col("_path").startswith(path), verdict, host + path) for verdict, host, path in ordered]

    def first_fit(pick: int, other: Column) -> Column:
        return reduce(lambda rest, rule: F.when(rule[0], F.lit(rule[pick])).otherwise(rest), reversed(fits), other)

    learned = F.when(F.col("_blocks") == 1, "block").otherwise("allow")
    return scored.select(
        "page_id", F.col("_host").alias("host"), F.col("_path").alias("path"), first_fit(2, F.lit(None).cast("string")).alias("rule"), first_fit(1, learned).alias("verdict")
    )
