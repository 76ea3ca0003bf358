"""Machine learning jobs that use the layers to validate or improve site selection inputs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, isnotnull, sqrt
from pyspark.sql.types import StructType

from plotscout.functions.geometry import shape_area
from plotscout.functions.sql import number, rounded_sort_key
from plotscout.functions.text import composed, contains_keyword, words
from plotscout.operators.cross_fit import cross_fit
from plotscout.operators.frames import attach, summarize
from plotscout.operators.k_means import k_means
from plotscout.operators.layer import Layer
from plotscout.operators.ordering import with_running_aggregates
from plotscout.operators.rivals import find_nearest_competitors
from plotscout.operators.selection import aggregate_block_population
from plotscout.operators.spatial import in_buffer, spatial_join, sum_nearby
from plotscout.rules import DEFAULT_RULES, SitingRules
from plotscout.runtime import materialize_with
from plotscout.sources.layers import (
    get_layer_output_namespace,
    read_layers,
    read_candidate_sites,
    read_table,
)

# Negation words that mark a clause in a Spanish zoning text as a prohibition.
NEGATION_PATTERN = r"(?U)\b(no|ni|sin|salvo|except\w*|exclu[iy]\w*|proh[ií]b\w*)\b"
# Character n-gram length and number of feature hashing buckets.
GRAM_LETTERS, BUCKETS = 6, 1 << 14


def fit_score_weights(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Fit distance and population weights to existing services' sales by least squares.

    Uses a closed-form solution based on covariances. Results are null if it is not unique.
    """
    services, blocks = read_layers(
        spark,
        source,
        services=["monthly_sales AS sales", "string(NULL) AS brand"],
        blocks=[rules.population],
    )
    services_with_sales = services.where("abs(sales) < double('Infinity')")
    catchment = {"pop": ("other_total_pers", in_buffer(rules.catchment_radius))}
    shops = sum_nearby(
        services_with_sales,
        aggregate_block_population(blocks),
        catchment,
        keep=["sales"],
        outer=False,
    )
    competitors = find_nearest_competitors(services, 1, reach=rules.distance_cap)
    shops = shops.where("pop IS NOT NULL").join(competitors, "gid", "left")
    # Columns d, p and s are distance, population and sales; two-letter names are covariances.
    capped_distance = f"least(dist, {rules.sql('distance_cap')})"
    samples = shops.selectExpr(
        f"{capped_distance} AS d", "double(pop) AS p", "sales AS s"
    )
    moments = samples.selectExpr(
        "count(*) AS n_train",
        f"{rounded_sort_key('min(d)')} < {rounded_sort_key('max(d)')} AND min(p) < max(p) AS inputs_vary",
        "min(s) < max(s) AS sales_vary",
        *(f"avg({name}) AS {name}" for name in "dps"),
        *(
            f"covar_pop({a}, {b}) AS {a}{b}"
            for a, b in ("dd", "pp", "dp", "ds", "ps", "ss")
        ),
    )
    determinant = (
        "if(inputs_vary AND dp * dp < dd * pp * (1 - 1e-12), dd * pp - dp * dp, NULL)"
    )
    return moments.selectExpr(
        "*",
        f"(ds * pp - ps * dp) / {determinant} AS distance_weight",
        f"(ps * dd - ds * dp) / {determinant} AS population_weight",
    ).selectExpr(
        "n_train",
        "s - distance_weight * d - population_weight * p AS intercept",
        "distance_weight",
        "population_weight",
        "if(sales_vary, try_divide(distance_weight * ds + population_weight * ps, ss), NULL) AS r2",
    )


def _count_parcels_by_block(parcels: Layer, outlines: Layer) -> tuple[DataFrame, int]:
    """Count the lots centred in each block outline by land use, and the extra flats on those lots.

    Land uses, including null, are indexed from 0. Returns the counts and the number of land uses.
    """
    land_uses = with_running_aggregates(
        parcels.rows.select("use").distinct(), ["use"], before={"kind": ("sum", "1")}
    )
    land_uses, metrics = materialize_with(land_uses.fillna(0, "kind"), n="count(*)")
    lots = spatial_join(parcels.centres("use").merge_copies(by=["use"]), outlines)
    counts_by_use = summarize(
        lots,
        ["other_outline AS outline", "use"],
        "count(*) AS n",
        "sum(copies - 1) AS flats",
    )
    counts = summarize(
        attach(counts_by_use, land_uses, ["use"]),
        ["outline"],
        "sum(flats) AS flats",
        "sum(n) AS lots",
        "sort_array(collect_list(struct(kind, double(n) AS n))) AS kinds",
    )
    return counts, metrics["n"]


def _sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse MLlib vector from SQL arrays, going through JSON to avoid a Python worker."""
    fields = f"0 AS type, {size:d} AS size, {indices} AS indices, {values} AS values"
    vector_json = F.expr(f"to_json(struct(struct({fields}) AS vector))")
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _build_block_samples(parcels: Layer, blocks: Layer) -> DataFrame:
    """Build one training sample per block, with `features`, `label` and `weight` columns."""
    outlines = blocks.merge_copies("min(gid) AS outline")
    counts, n_uses = _count_parcels_by_block(parcels, outlines)
    digest = "sha2(shape, 256) AS digest"
    outline_ids = outlines.rows.selectExpr(digest, "outline")
    samples = (
        attach(blocks.rows.selectExpr("*", digest), outline_ids, ["digest"])
        .withColumn("side", sqrt(F.abs(shape_area("shape"))))
        .transform(attach, counts, ["outline"], "left")
        .fillna(0, ["flats", "lots"])
    )
    features = _sparse_vector(
        n_uses + 2,
        f"coalesce(kinds.kind, array()) || array({n_uses}, {n_uses + 1})",
        "coalesce(kinds.n, array()) || array(side, flats)",
    )
    return samples.withColumn("features", features).selectExpr(
        "gid",
        "outline",
        "total_pers",
        "features",
        "if(total_pers >= 0, double(total_pers), NULL) AS label",
        "1 / (1 + flats + lots) AS weight",  # Larger counts have higher variance
    )


def impute_block_population(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate block populations from parcels and write the layer with missing values imputed.

    Without imputation, any site surrounded by blocks of unknown population scores 0.
    """
    parcels, blocks = read_layers(
        spark, source, parcels=["lower(trim(land_use)) AS use"], blocks=["total_pers"]
    )
    samples = _build_block_samples(parcels, blocks)
    model = LinearRegression(weightCol="weight", regParam=0.01)
    estimates = cross_fit(
        samples, model, col("prediction"), "outline", default=0.0
    ).selectExpr(
        "gid",
        "total_pers",
        "estimate AS predicted",
        "coalesce(total_pers, bigint(round(estimate))) AS filled_pers",
    )
    imputed_values = estimates.where("total_pers IS NULL").select("gid", "filled_pers")
    imputed_blocks = (
        read_table(spark, source, "blocks")
        .join(imputed_values, "gid", "left")
        .withColumns(
            {
                "total_pers": coalesce("total_pers", "filled_pers"),
                "is_estimated": isnotnull("filled_pers"),
            }
        )
    )
    get_layer_output_namespace(spark, source, output).replace(
        "blocks", imputed_blocks.drop("filled_pers")
    )
    return estimates


def with_char_ngrams(df: DataFrame, text_column: str) -> DataFrame:
    """Add `grams`, the character n-grams of each word, prefixed with `!` in negated clauses."""
    start_positions = f"sequence(1, greatest(len(word) - {GRAM_LETTERS - 1}, 1))"
    word_ngrams = f"transform({start_positions}, i -> substr(word, i, {GRAM_LETTERS}))"
    clause_ngrams = f"flatten(transform({words('clause')}, word -> {word_ngrams}))"
    negated_ngrams = f"transform({clause_ngrams}, gram -> '!' || gram)"
    tagged_ngrams = (
        f"if(clause RLIKE r'{NEGATION_PATTERN}', {negated_ngrams}, {clause_ngrams})"
    )
    clauses = "array_distinct(split(lower(_text), '[,;.]'))"
    return df.withColumn("_text", composed(text_column)).selectExpr(
        "* EXCEPT (_text)",
        f"flatten(transform({clauses}, clause -> {tagged_ngrams})) AS grams",
    )


def permitted_use_classifier(
    spark: SparkSession, source: str, rules: SitingRules = DEFAULT_RULES
) -> DataFrame:
    """Train on labelled permitted-use texts and predict whether each text allows shops.

    This handles prohibitions and synonyms that the keyword rule misclassifies.
    """
    zones = read_table(spark, source, "zones").where(f"`{rules.use_column}` != ''")
    zones = zones.withColumn(
        "keyword_match", contains_keyword(rules.use_column, rules.keyword)
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True
    )
    output_columns = ["gid", "keyword_match", "allows_shops"]
    samples = hashing_tf.transform(
        with_char_ngrams(zones, rules.use_column)
    ).selectExpr(
        *output_columns,
        "features",
        "if(allows_shops IN (0, 1), double(allows_shops), NULL) AS label",
    )
    model = LogisticRegression(
        regParam=0.02, standardization=False, maxIter=15, family="binomial"
    )
    positive_probability = vector_to_array(col("probability"))[1]
    return cross_fit(
        samples, model, positive_probability, "gid", default=0.5
    ).selectExpr(
        *output_columns, "estimate AS probability", "int(estimate >= 0.5) AS predicted"
    )


def site_segments(
    spark: SparkSession,
    source: str,
    rules: SitingRules = DEFAULT_RULES,
    segments: int = 5,
) -> DataFrame:
    """Cluster candidates into market segments by competitor distance and nearby population."""
    feature_exprs = {"u": rounded_sort_key("dist"), "v": "double(pop)"}
    sites, moments = materialize_with(
        read_candidate_sites(spark, source, rules, "dist", "pop").where(
            "pop IS NOT NULL"
        ),
        **{f"mean_{axis}": f"avg({expr})" for axis, expr in feature_exprs.items()},
        **{
            f"spread_{axis}": f"stddev_pop({expr})"
            for axis, expr in feature_exprs.items()
        },
    )

    def standardize_sql(axis: str) -> str:
        mean = moments[f"mean_{axis}"]
        stddev = moments[f"spread_{axis}"]
        return (
            f"({feature_exprs[axis]} - {number(mean)}) / {number(stddev)}"
            if stddev
            else "0D"
        )

    points = sites.selectExpr(
        "*", *(f"{standardize_sql(axis)} AS {axis}" for axis in feature_exprs)
    )
    return k_means(points, segments).drop(*feature_exprs)
