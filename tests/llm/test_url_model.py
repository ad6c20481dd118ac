from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakeferry.llm.url_filter import judge, train


def test_urls_are_judged_after_an_observed_query(spark):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get["rows"] == 3
    # made up for the test
    urls = spark.createDataFrame([("http://casino.example/", True), ("http://school.example/", False)], "url string, blocked boolean")
    judged = judge(urls, train(urls), []).select("doc.url", "verdict").collect()
    assert dict(map(tuple, judged)) == {"http://casino.example/": "block", "http://school.example/": "allow"}
