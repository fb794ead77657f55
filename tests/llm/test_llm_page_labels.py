"""Labels of documents reach the pages that show them."""

from starmart.llm.jobs import label_pages


def test_the_last_part_of_the_path_names_the_document(spark):
    urls = [
        "https://a.example/en/474", "http://b.example/474/", "https://a.example/en/00474.html?page=2#top", "https://a.example/x/5",
        "https://a.example/en/474/about", "https://a.example/en/v474", "https://474", "https://a.example/?id=474", None,
        "https://a.example/99999999999999999999", "https://a.example/en/474.htm", "https://a.example/en/6",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(474, 1, 0), (5, None, 1)], "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in label_pages(pages, labels).collect()}
    assert found == {(0, 474, 1, 0), (1, 474, 1, 0), (2, 474, 1, 0), (3, 5, None, 1)}
