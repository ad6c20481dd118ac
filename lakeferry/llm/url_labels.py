"""A starter set of labelled URLs for the URL filter; extend it with a crawl's own verdicts.

The hosts are invented, on reserved names. Blocked ones show how gambling, adult, pharmacy, spam,
advertising and piracy sites spell theirs; allowed ones are ordinary sites. Every host comes with the same
subdomains, endings and paths, so that only its name tells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKED = """
ad-banners ads-click ads-media ads-network ads-pixel ads-server ads-tracker adult-chat adult-dating
adult-video best-casino bets-now bets-online big-jackpot buy-pills casino-bonus casino-club
casino-royal casino-spins casino-wins cheap-loans cheap-meds cheap-watches click-farm content-farm
crack-download daily-bets diet-pills discount-pharmacy free-bonus free-games free-money free-porn
free-prizes free-slots free-spins link-farm link-track live-betting live-casino lucky-bets
online-casino online-pills online-poker pixel-track quick-bets sex-cams spam-blog spam-links
spam-mail sports-bets torrent-warez track-click track-visitors win-at-casino win-big win-cash
win-prizes xxx-x
""".split()

ALLOWED = """
allotment anthology archive.museum astronomy-club bakery bird-watching bookshop botany bridge-design
carpentry chess-notes city-council county-fair cycling earth-science encyclopedia entertaining
farmers-market forest gardener geology harbour health-institute heathland hiking history hospital
jazz-trio journal kitchen library lighthouse linguistics local-history mathematics mountain news
northeast northern orchestra other-things other-thoughts painting philosophy photography
physics.university pottery railway rethink rowing-club sailing school science-fair sheltering
software strengthen tenth-edition the-theatre the-thinker theatre then-and-now theorem theory
there-and-then thermal thetis thirteen this-and-that thistle thornton threads threshold tonight
translation village-hall volunteers weaving wetlands winter-sports youth-centre
""".split()

SUBDOMAINS = ["", "www.", "m.", "blog."]
ENDINGS = ["com", "org", "net"]
PATHS = ["/en/4033.html", "/de/1910", "/fr/6380/", "/es/88?page=2"]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The starter set as ``url`` and ``blocked``: every host in all its forms."""
    def each(values: list[str], name: str):
        return F.explode(F.array(*map(F.lit, values))).alias(name)

    hosts = spark.range(1).select(each(BLOCKED, "host"), F.lit(True).alias("blocked")).unionAll(
        spark.range(1).select(each(ALLOWED, "host"), F.lit(False).alias("blocked")))
    forms = hosts.select("*", each(SUBDOMAINS, "sub")).select("*", each(ENDINGS, "ending")).select("*", each(PATHS, "path"))
    return forms.select(F.concat(F.lit("https://"), "sub", "host", F.lit(".example."), "ending", "path").alias("url"), "blocked")
