from terrastat.operators.components import connected_components


def groups(spark, links):
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    return {r.node: r.component for r in found.collect()}


def test_a_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(500)]
    assert groups(spark, chain) == {i: 0 for i in range(501)}


def test_separate_components_repeated_links_and_loops(spark):
    links = [(5, 3), (3, 5), (5, 9), (20, 21), (7, 7), (None, 3), (21, 22), (20, 22)]
    assert groups(spark, links) == {3: 3, 5: 3, 9: 3, 20: 20, 21: 20, 22: 20}


def test_no_links(spark):
    assert groups(spark, []) == {}
