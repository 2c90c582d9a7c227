from storelens.operators.components import connected_components


def components(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(df, "a", "b").collect()}


def test_chain_star_loops_and_nulls(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    got = components(spark, chain + star + [(7, 7), (None, 3), (900, 899), (899, 900)])
    assert got == {
        **{i: 100 for i in range(101, 161)}, **{i: 500 for i in range(501, 540)}, 900: 899}


def test_no_links(spark):
    assert components(spark, []) == {}
