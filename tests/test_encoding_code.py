import re

from clientele.learning.features import FeatureEncoder
from clientele.runtime import materialize

JIT_METHOD_SIZE_LIMIT = 8000


def test_encoder_codegen_stays_below_jit_method_size_limit(spark, capsys):
    string_exprs = (f"string(nullif(id % 5, {i})) AS text_{i}" for i in range(5))
    numeric_exprs = (f"double(nullif(id % 13, {i})) AS number_{i}" for i in range(30))
    df = materialize(
        spark.range(100, numPartitions=1).selectExpr(*string_exprs, *numeric_exprs)
    )
    FeatureEncoder.fit(df).vectorize(df).select("features").explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT
