"""End-to-end jobs: read the bank tables, compute, write result tables into
the shared folder (``spark.checkpoint.dir``/tables) and return what was
written.  Each run publishes a version of its own, so a rerun after a stop leaves no
duplicates, and earlier results stay readable."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_yymmdd
from ..models import crossval as CV
from ..models.classifiers import GaussianNB, L2Logistic
from ..models.boosting import RealAdaBoost
from ..models.evaluation import classification_metrics, lift_curve, model_leaderboard
from ..models.learning import learning_curve, linspace
from ..models.neighbours import NearestNeighbours
from ..models.ordinal import row_position
from ..models.per_split import save_models
from ..models.splits import Splits, finish, split_tables
from ..models.trees import ExtraTrees, GradientBoosting, RandomForest
from ..operators import alignment as AL
from ..operators import features as FE
from ..operators import ledger as L
from ..operators.arrears import loan_arrears
from ..operators.monthly import monthly_stats
from ..operators.revisions import panel_changes
from ..session import checkpointed, table_path
from ..sources.bank import describe_columns, line_numbers, read_bank_tables, read_table
from ..sources.stage import export_csv, stage_table
from .features import feature_table_of, loan_panel_of, panel_of
from .ledger import instalments_of
from .models import SEED, model_input_of
from .profile import client_profile_of


def monthly_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate postings (declared schema, known codes), drop repeated
    deliveries, and write the monthly panel keyed by account and month."""
    trans = L.validate_codes(read_table(spark, data_dir, "trans"))
    panel = monthly_stats(L.normalize_ledger(trans))
    return stage_table(panel, table_path(spark, "monthly_panel", data_dir),
                       cluster_by=("account_id",), sort_by=("account_id", "month_end"))


def panel_revisions_job(spark: SparkSession, data_dir: str, until: date = date(1997, 12, 15)) -> DataFrame:
    """Publish the monthly panel of the postings up to ``until``, then that of all
    postings, and list what the second version adds or changes."""
    trans = read_table(spark, data_dir, "trans")
    path = table_path(spark, "revised_panel", data_dir)
    before, after = [
        stage_table(monthly_stats(L.normalize_ledger(postings)), path, cluster_by=("account_id",),
                    sort_by=("account_id", "month_end"))
        for postings in (trans.where(parse_yymmdd("date") <= F.lit(until)), trans)]
    return panel_changes(before, after)


def stage_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly panel written as a table and read back unchanged."""
    return stage_table(panel_of(spark, data_dir), table_path(spark, "staged_panel", data_dir))


def client_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client profile, written as a table."""
    return stage_table(client_profile_of(spark, data_dir), table_path(spark, "client_profile", data_dir),
                       cluster_by=("account_id",))


def loan_lags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 months before and 60 from each loan's start, written as two
    tables; returns both read back as one (offsets -20..-1 and 1..60)."""
    panel = checkpointed(loan_panel_of(spark, data_dir))     # read once for each table
    loan = read_table(spark, data_dir, "loan")
    cols = ["loan_id", "account_id", "k", "start_date", "month_end",
            *AL.LAG_METRICS]
    back = AL.align_months(panel, loan, 20, True).withColumn("k", -F.col("k")).select(*cols)
    fwd = AL.align_months(panel, loan, 60, False).select(*cols)
    b = stage_table(back, table_path(spark, "loan_months_before", data_dir), cluster_by=("loan_id",))
    f = stage_table(fwd, table_path(spark, "loan_months_after", data_dir), cluster_by=("loan_id",))
    return b.unionByName(f)


def model_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 47 features and class per loan, exported as CSV (loan_id first)."""
    return export_csv(feature_table_of(spark, data_dir), table_path(spark, "loan_features_csv", data_dir))


def export_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_csv(feature_table_of(spark, data_dir), table_path(spark, "exported_features", data_dir))


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the nine classifiers and both soft votes on four folds ×
    two repeats; write the per-fold scores; rank models by mean test accuracy
    and lift."""
    scores = CV.cross_validate(model_input_of(spark, data_dir), k=4, repeats=2, seed=SEED,
                               score_train=False)
    stored = stage_table(scores, table_path(spark, "model_comparison_scores", data_dir))
    metrics = classification_metrics(stored.where(F.col("split") == "test"),
                                     ("model", "repeat", "fold"))
    return model_leaderboard(metrics).select("model", "metric", "mean", "std", "min", "max",
                                             "rank")


def loan_ranking_job(spark: SparkSession, data_dir: str, repeats: int = 20) -> DataFrame:
    """Random-forest scores on 4 folds × ``repeats`` repeats; accuracy, success
    rate and lifts of the safest 10%..100% of each test fold."""
    data = model_input_of(spark, data_dir)
    sp = split_tables(data, FE.feature_names(), 4, repeats, SEED, scale=False)
    scores = CV.make_model("random_forest", SEED).score(sp)
    stored = stage_table(scores, table_path(spark, "loan_ranking_scores", data_dir))
    curve = lift_curve(stored, fold_cols=("repeat", "fold"))
    return curve.drop("folds")


def learning_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    data = model_input_of(spark, data_dir)
    tenth = linspace(0.1, 1.0, 5)
    models = [
        ("gaussian_nb", GaussianNB(), linspace(0.4, 1.0, 7), True),
        ("logistic_regression", L2Logistic(C=1.0), linspace(0.3, 1.0, 7), False),
        ("knn", NearestNeighbours(k=5), tenth, True),
        ("extra_trees", ExtraTrees(trees=200, depth=7, features_per_split=5, seed=SEED), tenth,
         True),
        ("random_forest", RandomForest(trees=200, depth=6, features_per_split=5, min_leaf=3,
                                       seed=SEED), tenth, False),
        ("adaboost", RealAdaBoost(rounds=300, rate=0.1), tenth, False),
        ("gradient_boosting", GradientBoosting(rounds=200, rate=0.02, depth=5,
                                               features_per_split=7, min_leaf=20, seed=SEED),
         linspace(0.3, 1.0, 5), False),
    ]
    curve = learning_curve(data, models, k=10)
    return stage_table(curve, table_path(spark, "learning_curves", data_dir))


def _ranked(imp: DataFrame, top: int) -> DataFrame:
    w = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    return (imp.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top).select("model", "rank", "feature", "importance"))


def feature_importance_job(spark: SparkSession, data_dir: str, top: int = 45) -> DataFrame:
    """Impurity importances of the four tree ensembles fitted once on all
    complete rows: the ``top`` features of each, normalised to sum to 1."""
    data = model_input_of(spark, data_dir)
    names = FE.feature_names()
    whole = split_tables(data, names, k=1, repeats=1, seed=SEED, scale=False)
    # With one fold every row is in the "test" split; train on all of them.
    whole.train = whole.evaluate.drop("split")
    rows = []
    for name in ("random_forest", "gradient_boosting", "extra_trees", "adaboost"):
        classifier = CV.make_model(name, SEED)
        shares = [0.0] * len(names)
        for model in classifier.models(whole).values():
            if not isinstance(model, float):
                shares = classifier.importances(model, len(names)).tolist()
        rows += [(name, feature, share) for feature, share in zip(names, shares, strict=True)]
    return _ranked(spark.createDataFrame(rows, "model string, feature string, importance double"), top)


def _write_scores_report(spark: SparkSession, data_dir: str, features: DataFrame, table: str) -> DataFrame:
    complete = F.lit(True)
    for name in FE.feature_names():
        complete = complete & F.col(name).isNotNull()
    per_loan = features.groupBy("loan_id").agg(F.bool_and(complete).alias("complete"))
    report = per_loan.agg(F.count("*").alias("loans"), F.count_if("complete").alias("scored"),
                          F.count_if(~F.col("complete")).alias("left_out"))
    return stage_table(report, table_path(spark, table, data_dir))


def loan_scores_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans in the feature table, loans scored, and loans left out because a
    feature is missing; written beside the scores."""
    return _write_scores_report(spark, data_dir, feature_table_of(spark, data_dir), "loan_scores_report")


def loan_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold random-forest probability of default for every loan with
    complete features; writes the scores and a report of loans left out."""
    features = checkpointed(feature_table_of(spark, data_dir))
    scores = CV.out_of_fold(CV.model_input(features), "random_forest", k=4, seed=SEED)
    _write_scores_report(spark, data_dir, features, "loan_scores_left_out")
    return stage_table(scores, table_path(spark, "loan_scores", data_dir), cluster_by=("loan_id",))


def running_loan_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn default risk from finished loans, save the model, and rank the
    running loans by the risk that the saved model gives them."""
    names = FE.feature_names()
    status = read_table(spark, data_dir, "loan").select("loan_id", F.upper(F.trim("status")).alias("status"))
    loans = checkpointed(feature_table_of(spark, data_dir).join(status, "loan_id"))
    running = loans.where(F.col("status").isin("C", "D")).select("loan_id", "class")

    def rows(*statuses: str) -> DataFrame:
        chosen = FE.complete_rows(loans.where(F.col("status").isin(*statuses)), names)
        return finish(chosen.withColumns({"repeat": F.lit(0), "fold": F.lit(0), "split": F.lit("test")}), names)

    splits = Splits(rows("A", "B"), rows("C", "D"), [(0, 0)], names)
    forest = CV.make_model("random_forest", SEED)
    models = save_models(spark, forest.models(splits), table_path(spark, "running_loan_model", data_dir))
    p_default = F.col("p_default") if models else F.lit(None).cast("double")
    scored = checkpointed(forest.score(splits, models).select(
        "loan_id", p_default.alias("p_default"), (-p_default).alias("safety")).where("p_default is not null"))
    ranked = row_position(scored, "safety", "loan_id").select(
        "loan_id", "p_default", (F.col("pos") + 1).cast("long").alias("risk_rank"))
    return stage_table(running.join(ranked, "loan_id", "left").select("loan_id", "class", "p_default", "risk_rank"),
                       table_path(spark, "running_loan_scores", data_dir))


def forest_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate random forests of every combination of depth and largest
    number of leaves on the same folds, best first."""
    splits = split_tables(model_input_of(spark, data_dir), FE.feature_names(), 4, 2, SEED, scale=False)
    settings = [(depth, leaves) for depth in (5, 6, 7) for leaves in (15, 20)]

    def score(setting: tuple[int, int]) -> DataFrame:
        depth, leaves = setting
        scores = RandomForest(depth=depth, max_leaves=leaves, seed=SEED).score(splits)
        return scores.withColumns({"depth": F.lit(depth), "leaves": F.lit(leaves)})

    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        scores = reduce(DataFrame.unionByName, pool.map(score, settings))
    folds = classification_metrics(scores, ("depth", "leaves", "repeat", "fold"))
    best_first = Window.orderBy(F.desc("accuracy_mean"), "depth", "leaves")      # of six rows
    return folds.groupBy("depth", "leaves").agg(
        F.avg("accuracy").alias("accuracy_mean"), F.stddev_samp("accuracy").alias("accuracy_std"),
        F.avg("lift").alias("lift_mean")).withColumn("setting_rank", F.row_number().over(best_first))


def loan_arrears_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments due and paid per borrowing account and month."""
    last = read_table(spark, data_dir, "trans").agg(F.max(parse_yymmdd("date")).alias("last_day"))
    return loan_arrears(read_table(spark, data_dir, "loan"), instalments_of(spark, data_dir), last)


def load_bank_files(spark: SparkSession, files_dir: str) -> DataFrame:
    """Load the bank's text export into typed tables and describe every column.
    A field that doesn't fit its column's type fails the job."""
    tables = read_bank_tables(spark, files_dir, fmt="asc")
    loaded = {name: stage_table(df, table_path(spark, f"bank_{name}", files_dir)) for name, df in tables.items()}
    return reduce(DataFrame.unionByName, [describe_columns(name, df) for name, df in loaded.items()])


def file_order_balances(spark: SparkSession, files_dir: str) -> DataFrame:
    """Load the posting export with the place of each line, and take each account's
    closing balance from the day's last line, whatever the postings' ids."""
    postings = read_table(spark, files_dir, "trans", fmt="asc", seq=True).select(
        "trans_id", "account_id", parse_yymmdd("date").alias("date"), "balance", "seq")
    loaded = stage_table(postings, table_path(spark, "postings_in_file_order", files_dir))
    return line_numbers(L.end_of_day(loaded, order="seq"), loaded).select(
        "account_id", "day", "line", F.col("last_trans_id").alias("trans_id"), "closing_balance")
