"""Jobs over the two-level topic tree: fitting, scoring, saving, views and reports.

Two corpora feed the tree:

* the *folder* corpus of :func:`topictree.sources.files.read_text_corpus`, one
  row per visible uri with its newest version, as a folder reader sees the
  archive; the whole-job functions (``cluster_text_files`` and its reports)
  use it;
* the *file* corpus of :func:`topictree.plans.corpus.document_tokens`, one row
  per delivered file_id; the level-by-level functions use it.

A fitted tree is written to the shared folder with every document's place in it,
once for each version of the input files.  Every job over the same files, in this
session or another, reads that fit; when a file is added or rewritten, the next job
fits a new tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topictree.operators.agreement import adjusted_rand_index, best_matching
from topictree.operators.features import feature_rows, featurize, vocabulary_index
from topictree.operators.kmeans import GroupedKMeans, assign, centers_frame
from topictree.operators.quality import silhouettes
from topictree.operators.topics import topic_labels
from topictree.plans.corpus import archive_files, document_texts, merged_snapshot, stop_words
from topictree.plans.hierarchy import LEVEL1, LEVEL2, ROOT, VECTOR, HierarchyModel, fit_hierarchy, register_views, saved_table
from topictree.plans.terms import collected_vocabulary
from topictree.session import cut_lineage, job_dir
from topictree.sources import files as src
from topictree.sources.versions import input_version, is_finished, kept_as, mark_finished
from topictree.functions.paths import file_name, is_hidden
from topictree.functions.text import clean_text, joined_tokens, split_tokens
from topictree.operators.preprocess import preprocess

TOP_TERMS = 10
EXEMPLARS = 5
PREVIEW_ROWS = 20
CHOOSE_K = tuple(range(2, 11))
STABILITY_RUNS = 5

_MODELS: dict[str, HierarchyModel] = {}


# -- corpora ------------------------------------------------------------------


def folder_tokens(files: DataFrame, stops: list[str]) -> DataFrame:
    """``(uri, file_id, archive_id, modified_at, cleaned, filtered)`` of each visible uri's newest version.

    The same documents as :func:`topictree.sources.files.read_text_corpus`, but
    every row is cleaned on the scan's partitions first, and the newest version per
    uri is then chosen among cleaned rows: the work is spread over all tasks, and the
    shuffle carries each cleaned text once.  ``filtered`` has the tokens joined by spaces.
    """
    visible = files.where(~is_hidden("uri")).select(
        "uri", "file_id", "archive_id", "modified_at", "ingested_at",
        clean_text("content").alias("cleaned"),
    )
    newest = visible.groupBy("uri").agg(
        F.max_by(F.struct("file_id", "archive_id", "modified_at", "cleaned"), src.version_order()).alias("v")
    )
    texts = newest.select("uri", "v.*")
    return texts.select("*", joined_tokens("cleaned", stops).alias("filtered"))


def _folder_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return folder_tokens(archive_files(spark, folder), stop_words(spark, folder))


def _file_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return document_texts(spark, folder, "uri", "modified_at")


FOLDER_KEEP = ["file_id", "archive_id", "modified_at", "cleaned"]
FILE_KEEP = ["uri", "modified_at"]


def _fitted(
    spark: SparkSession, name: str, paths: list[str], tokens: DataFrame, id_col: str, keep: list[str], normalize: bool = False
) -> tuple[HierarchyModel, str]:
    """The tree of ``tokens``, which come from the tables at ``paths``, and the folder it is saved in.

    The folder holds the model and, from the fit's checkpointed features, every
    document's tokens and clusters; all reports over this tree read that table.
    """
    tree = f"tree_{name}_{'unit' if normalize else 'raw'}"
    path = job_dir(spark, tree, *paths, input_version(spark, *paths), kept_as((LEVEL1, LEVEL2)))
    if not is_finished(spark, path):
        model, out = fit_hierarchy(tokens, id_col, keep, LEVEL1, LEVEL2, normalize)
        out.write.mode("overwrite").parquet(f"{path}/assignments")
        model.save(spark, f"{path}/model", overwrite=True)
        mark_finished(spark, path)
        _MODELS[path] = model
    if path not in _MODELS:
        _MODELS[path] = HierarchyModel.load(spark, f"{path}/model")
    return _MODELS[path], path


def _paths(folder: str, *tables: str) -> list[str]:
    return [src.table_path(folder, t) for t in (*tables, "stop_words")]


def _folder_fit(spark: SparkSession, folder: str, normalize: bool = False) -> tuple[HierarchyModel, str]:
    tokens = _folder_corpus(spark, folder)
    return _fitted(spark, "folder", _paths(folder, "archive_files"), tokens, "uri", FOLDER_KEEP, normalize)


def _file_fit(spark: SparkSession, folder: str) -> tuple[HierarchyModel, str]:
    return _fitted(spark, "files", _paths(folder, "archive_files"), _file_corpus(spark, folder), "file_id", FILE_KEEP)


def folder_tree(spark: SparkSession, folder: str, normalize: bool = False) -> HierarchyModel:
    """The tree fitted on the folder corpus (one document per visible uri)."""
    return _folder_fit(spark, folder, normalize)[0]


def file_tree(spark: SparkSession, folder: str) -> HierarchyModel:
    """The tree fitted on the file corpus (one document per file_id)."""
    return _file_fit(spark, folder)[0]


def _scored(spark: SparkSession, path: str) -> DataFrame:
    """The table of a fit that :func:`_fitted` saved, with its tokens as arrays."""
    return spark.read.parquet(f"{path}/assignments").withColumn("filtered", split_tokens("filtered"))


def folder_scored(spark: SparkSession, folder: str, normalize: bool = False) -> DataFrame:
    """Folder-corpus assignments: ``(uri, file_id, archive_id, modified_at, cleaned, filtered,
    cluster_id, distance, subcluster_id, sub_distance)``."""
    return _scored(spark, _folder_fit(spark, folder, normalize)[1])


def file_scored(spark: SparkSession, folder: str) -> DataFrame:
    """File-corpus assignments: ``(file_id, uri, modified_at, filtered, cluster_id,
    distance, subcluster_id, sub_distance)``."""
    return _scored(spark, _file_fit(spark, folder)[1])


# -- the whole job ---------------------------------------------------------------


def cluster_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive like a folder, split it into 5 topics and each topic into 3 subtopics.

    Writes both levels' centroids with each node's vocabulary and IDF, and
    registers the level views.
    """
    model = folder_tree(spark, folder)
    out = folder_scored(spark, folder)
    register_views(out, "uri", sorted(model.centers2))
    return out.select("uri", "file_id", "cluster_id", "subcluster_id")


def cluster_text_folder(spark: SparkSession, path: str, stops: list[str], model_path: str) -> DataFrame:
    """Organise the text files of a folder into 5 topics with 3 subtopics each.

    One row per file, empty ones included: ``(file_name, n_bytes, cluster_id,
    subcluster_id)`` with the UTF-8 length of its text.  The model replaces the one at
    ``model_path``, and the level views are registered.
    """
    texts = src.read_text_folder(spark, path)
    docs = texts.select(
        file_name("doc_id").alias("file_name"), F.octet_length("text").cast("long").alias("n_bytes"), "text"
    )
    tokens = docs.select("file_name", "n_bytes", joined_tokens(clean_text("text"), stops).alias("filtered"))
    model, out = fit_hierarchy(tokens, "file_name", keep=["n_bytes"])
    model.save(spark, model_path, overwrite=True)
    register_views(out, "file_name", sorted(model.centers2))
    return out.select("file_name", "n_bytes", "cluster_id", "subcluster_id")


def cluster_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """One row per leaf of the tree: its document count and five-word label."""
    labels = topic_labels(folder_scored(spark, folder), by=["cluster_id", "subcluster_id"])
    return labels.select("cluster_id", "subcluster_id", "n_docs", "label")


def cluster_views(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the level views, tagged with the view's name."""
    model = folder_tree(spark, folder)
    names = register_views(folder_scored(spark, folder), "uri", sorted(model.centers2))
    parts = [
        spark.table(name).select(F.lit(name).alias("view_name"), "uri", F.col("prediction").cast("int"))
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cluster_preview(spark: SparkSession, folder: str, cluster: int = 0, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` documents of one level-1 cluster by uri, with subcluster and cleaned text.

    The limit is the feature: a per-task top-k by uri, then one small merge.
    """
    members = folder_scored(spark, folder).where(F.col("cluster_id") == cluster)
    return members.orderBy("uri").limit(rows).select("uri", "subcluster_id", "cleaned")


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squared distances per node, at both levels."""
    out = folder_scored(spark, folder)
    level1 = out.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("distance").alias("cost")
    ).select(F.lit(1).alias("level"), "cluster_id", "n_docs", "cost")
    level2 = out.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("sub_distance").alias("cost")
    ).select(F.lit(2).alias("level"), "cluster_id", "n_docs", "cost")
    return level1.unionByName(level2).select(
        F.col("level").cast("int"), F.col("cluster_id").cast("int"), "n_docs", "cost"
    )


def cluster_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) per cluster at level 1 and per subcluster at level 2.

    ``(level, cluster_id, subcluster_id, n_docs, silhouette, cost)``; at
    level 1 ``subcluster_id`` is null.  Each level is scored in its own
    feature space, like the fit.
    """
    model = folder_tree(spark, folder)
    tokens = folder_scored(spark, folder).select("uri", "filtered")
    index1 = vocabulary_index(model.vocabulary(spark, 1).drop("node"))
    f1 = featurize(tokens, index1, keep=["uri", "filtered"]).withColumn("node", F.lit(ROOT))
    a1 = assign(f1, centers_frame(spark, model.centers1), "node")
    dims1 = {ROOT: len(model.terms(1).get(ROOT, []))}
    s1 = silhouettes(a1, dims1).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("silhouette").alias("silhouette"), F.sum("distance").alias("cost")
    ).select(
        F.lit(1).alias("level"), F.col("cluster").alias("cluster_id"),
        F.lit(None).cast("int").alias("subcluster_id"), "n_docs", "silhouette", "cost",
    )
    parents = a1.select("uri", "filtered", F.col("cluster").alias("cluster_id"))
    f2 = model.level2_features(parents, "uri")
    a2 = assign(f2, centers_frame(spark, model.centers2), "node")
    terms2 = model.terms(2)
    dims2 = {n: len(terms2.get(n, [])) for n in model.centers2}
    s2 = silhouettes(a2, dims2).groupBy("node", "cluster").agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("silhouette").alias("silhouette"), F.sum("distance").alias("cost")
    ).select(
        F.lit(2).alias("level"), F.col("node").alias("cluster_id"),
        F.col("cluster").alias("subcluster_id"), "n_docs", "silhouette", "cost",
    )
    return s1.unionByName(s2).select(
        F.col("level").cast("int"), F.col("cluster_id").cast("int"), F.col("subcluster_id").cast("int"),
        "n_docs", "silhouette", "cost",
    )


def normalized_cluster_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """The tree fitted on unit-length TF-IDF vectors at both levels."""
    return folder_scored(spark, folder, normalize=True).select("uri", "cluster_id", "subcluster_id")


# -- level by level ----------------------------------------------------------------


def level1_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 level-1 centroids over the corpus vocabulary, zeros included."""
    c = file_tree(spark, folder).centroids(spark, 1)
    return c.select(F.col("cluster").alias("cluster_id"), "term", "weight")


def level1_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every file's nearest level-1 centroid and its squared distance."""
    return file_scored(spark, folder).select("file_id", "cluster_id", "distance")


def level2_feature_space(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, IDF and TF-IDF in each level-1 cluster's refitted feature space."""
    model = file_tree(spark, folder)
    level1 = file_scored(spark, folder).select("file_id", "filtered", "cluster_id")
    feats = model.level2_features(level1, "file_id")
    rows = feature_rows(feats, ["node", "file_id"], empty_row=True)
    return rows.select(F.col("node").alias("cluster_id"), "file_id", "term", "tf", "idf", "tfidf")


def level2_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """The subcluster centroids of every level-1 cluster, over its own vocabulary."""
    c = file_tree(spark, folder).centroids(spark, 2)
    return c.select(F.col("node").alias("cluster_id"), F.col("cluster").alias("subcluster_id"), "term", "weight")


def level2_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every file's subcluster inside its own level-1 cluster, with the squared distance."""
    out = file_scored(spark, folder)
    return out.select("file_id", "cluster_id", "subcluster_id", F.col("sub_distance").alias("distance"))


def save_level1_model(spark: SparkSession, folder: str) -> DataFrame:
    """Write the level-1 model and read its centroids back."""
    path = _file_fit(spark, folder)[1]
    return saved_table(spark, f"{path}/model", "level1/centroids").select("cluster_id", "term", "weight")


def save_level2_models(spark: SparkSession, folder: str) -> DataFrame:
    """Write one level-2 model per parent and read their centroids back."""
    path = _file_fit(spark, folder)[1]
    return saved_table(spark, f"{path}/model", "level2/centroids").select("cluster_id", "subcluster_id", "term", "weight")


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the saved level models and place every archived file with them.

    ``(file_id, cluster_id, subcluster_id)``: the model is read back from its
    files alone and applied to the files' tokens, so the result equals the fit's
    own assignments only if nothing was lost on the way.
    """
    loaded = HierarchyModel.load(spark, f"{_file_fit(spark, folder)[1]}/model")
    out = loaded.assign(_file_corpus(spark, folder), "file_id")
    return out.select("file_id", "cluster_id", "subcluster_id")


def drop_feature_space(spark: SparkSession, folder: str) -> DataFrame:
    """The input of the level-2 refit: each file's tokens and its level-1
    cluster as ``node``, with the level-1 counts, weights and distance dropped."""
    out = file_scored(spark, folder)
    return out.select("file_id", F.col("cluster_id").alias("node"), "filtered")


def cluster_members(spark: SparkSession, folder: str, cluster: int = 0) -> DataFrame:
    """The files of one level-1 cluster with their tokens, as refitted inside it."""
    out = file_scored(spark, folder)
    return out.where(F.col("cluster_id") == cluster).select("file_id", "filtered")


def _keywords(centroids: DataFrame, by: list[str]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = centroids.where(F.col("weight") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= TOP_TERMS)


def cluster_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each level-1 centroid's ten heaviest terms."""
    c = level1_centroids(spark, folder)
    return _keywords(c, ["cluster_id"]).select("cluster_id", "rank", "term", "weight")


def subcluster_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each level-2 centroid's ten heaviest terms in its parent's vocabulary."""
    c = level2_centroids(spark, folder)
    return _keywords(c, ["cluster_id", "subcluster_id"]).select(
        "cluster_id", "subcluster_id", "rank", "term", "weight"
    )


def topic_labels_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """A label per level-1 cluster, from that cluster's documents alone."""
    out = file_scored(spark, folder)
    return topic_labels(out, by=["cluster_id"]).select("cluster_id", "n_docs", "label")


# -- seeding and the choice of k --------------------------------------------------------


def _level1_features(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    tokens = cut_lineage(_file_corpus(spark, folder).select("file_id", "filtered"))
    vocab = collected_vocabulary(tokens, LEVEL1.vocab_size, LEVEL1.min_df)
    dim = vocab.count()
    return featurize(tokens, vocabulary_index(vocab), keep=["file_id"]).select("file_id", *VECTOR), dim


def kmeans_parallel_init(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means|| starting centres at both levels.

    ``(level, cluster_id, center_id, term, weight)``: at level 1 ``cluster_id``
    is null; at level 2 it is the parent whose feature space the centre lives in.
    """
    model = file_tree(spark, folder)
    level1 = file_scored(spark, folder).select("file_id", "filtered", "cluster_id")
    f1 = featurize(level1, model.index(spark, 1), keep=["file_id"])
    # Seeding reads the vectors several times.
    f1 = cut_lineage(f1.select("file_id", F.lit(ROOT).alias("node"), *VECTOR))
    km1 = GroupedKMeans(LEVEL1.k, seed=1, id_col="file_id")
    init1 = km1.initial_centers(f1, {ROOT: len(model.terms(1).get(ROOT, []))})
    f2 = cut_lineage(model.level2_features(level1, "file_id").select("file_id", "node", *VECTOR))
    terms2 = model.terms(2)
    km2 = GroupedKMeans(model.level2.k, seed=2, id_col="file_id")
    init2 = km2.initial_centers(f2, {n: len(terms2.get(n, [])) for n in model.centers2})
    rows = []
    names1 = model.terms(1).get(ROOT, [])
    for j, c in enumerate(init1.get(ROOT, [])):
        rows += [(1, None, j, names1[t], float(v)) for t, v in enumerate(c)]
    for n, centers in sorted(init2.items()):
        for j, c in enumerate(centers):
            rows += [(2, int(n), j, terms2[n][t], float(v)) for t, v in enumerate(c)]
    return spark.createDataFrame(rows, "level int, cluster_id int, center_id int, term string, weight double")


def choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """Level-1 cost for every k from 2 to 10, all fitted in the same passes.

    The features are replicated once per candidate k with ``node = k``, so the
    grouped k-means advances all nine clusterings in one job per round.
    ``(k, n_clusters, n_docs, cost, rounds)``.
    """
    feats, dim = _level1_features(spark, folder)
    ks = F.array(*[F.lit(k) for k in CHOOSE_K])
    replicated = cut_lineage(feats.withColumn("node", F.explode(ks)))
    km = GroupedKMeans({k: k for k in CHOOSE_K}, LEVEL1.max_iter, LEVEL1.tol, seed=1, id_col="file_id")
    fit = km.fit(replicated, {k: dim for k in CHOOSE_K})
    assigned = assign(replicated, centers_frame(spark, fit.centers), "node")
    cost = assigned.groupBy("node").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("distance").alias("cost"))
    meta = spark.createDataFrame(
        [(int(k), int(len(fit.centers[k])), int(fit.rounds.get(k, 0))) for k in CHOOSE_K],
        "node int, n_clusters int, rounds int",
    )
    out = cost.join(meta, "node")
    return out.select(F.col("node").alias("k"), "n_clusters", "n_docs", "cost", "rounds")


def cluster_stability(spark: SparkSession, folder: str, runs: int = STABILITY_RUNS) -> DataFrame:
    """How much the level-1 topics depend on k-means' random start.

    The level-1 features are copied once per run with ``node = run``; seeding
    draws hash the node, so every run starts from its own k-means|| centres,
    and all runs advance in the same job per round.  Each run is compared with
    run 1 by the adjusted Rand index of their assignments.
    ``(run, n_clusters, rounds, cost, n_docs, ari)``; run 1 has ``ari`` 1.
    """
    feats, dim = _level1_features(spark, folder)
    ids = list(range(1, runs + 1))
    replicated = cut_lineage(feats.withColumn("node", F.explode(F.array(*[F.lit(r) for r in ids]))))
    km = GroupedKMeans(LEVEL1.k, LEVEL1.max_iter, LEVEL1.tol, seed=1, id_col="file_id")
    fit = km.fit(replicated, {r: dim for r in ids})
    # Scored once and kept: cost and agreement both read these small rows.
    assigned = cut_lineage(
        assign(replicated, centers_frame(spark, fit.centers), "node").select("file_id", "node", "cluster", "distance")
    )
    cost = assigned.groupBy("node").agg(F.sum("distance").alias("cost"))
    # Every run's cluster next to run 1's, with one shuffle keyed by file.
    first = F.max(F.when(F.col("node") == 1, F.col("cluster"))).over(Window.partitionBy("file_id"))
    pairs = assigned.select("node", "cluster", first.alias("first"))
    agreement = adjusted_rand_index(pairs, "first", "cluster", ["node"])
    meta = spark.createDataFrame(
        [(r, int(len(fit.centers[r])), int(fit.rounds.get(r, 0))) for r in ids],
        "node int, n_clusters int, rounds int",
    )
    out = meta.join(cost, "node").join(agreement, "node")
    return out.select(F.col("node").alias("run"), "n_clusters", "rounds", "cost", "n_docs", "ari")


# -- merged corpus, saved models and drift ---------------------------------------------


def refit_hierarchy_on_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming files into the snapshot, then refit the whole tree on it."""
    visible = merged_snapshot(spark, folder).where(~is_hidden("uri"))
    tokens = folder_tokens(visible, stop_words(spark, folder))
    _, path = _fitted(spark, "merged", _paths(folder, "archive_files", "incoming_files"), tokens, "uri", ["file_id"])
    return spark.read.parquet(f"{path}/assignments").select("uri", "file_id", "cluster_id", "subcluster_id")


def continue_topics_after_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Which topic of the refitted tree goes on with which topic of the old one.

    One row per old and new level-1 cluster that share files: ``(old_cluster_id,
    new_cluster_id, n_files, old_share, new_share, continues)``.  Files that the old tree
    did not know count under a null ``old_cluster_id``.  ``continues`` marks the
    one-to-one matching that keeps the most files together.
    """
    old = folder_scored(spark, folder).select("uri", F.col("cluster_id").alias("old_cluster_id"))
    new = refit_hierarchy_on_merged(spark, folder).select("uri", F.col("cluster_id").alias("new_cluster_id"))
    pairs = new.join(old, "uri", "left").groupBy("old_cluster_id", "new_cluster_id")
    shared = cut_lineage(pairs.agg(F.count("*").alias("n_files")))  # a row per pair of clusters
    known = shared.where(F.col("old_cluster_id").isNotNull()).collect()
    continues = F.lit(False)
    for a, b in sorted(best_matching({(r.old_cluster_id, r.new_cluster_id): r.n_files for r in known})):
        continues = continues | (F.col("old_cluster_id").eqNullSafe(a) & (F.col("new_cluster_id") == b))
    old_size = F.sum("n_files").over(Window.partitionBy("old_cluster_id"))
    new_size = F.sum("n_files").over(Window.partitionBy("new_cluster_id"))
    return shared.select(
        "old_cluster_id", "new_cluster_id", "n_files",
        F.when(F.col("old_cluster_id").isNotNull(), F.col("n_files") / old_size).alias("old_share"),
        (F.col("n_files") / new_size).alias("new_share"),
        continues.alias("continues"),
    )


def saved_tree(spark: SparkSession, folder: str) -> HierarchyModel:
    """The saved folder tree, read from its files; it is fitted only if the archive changed since."""
    return HierarchyModel.load(spark, f"{_folder_fit(spark, folder)[1]}/model")


def incoming_tokens(files: DataFrame, stops: list[str], deduplicate: bool = True) -> DataFrame:
    """Tokens of each distinct incoming file_id: ``(file_id, uri, modified_at, filtered)``.

    ``deduplicate=False`` is for input whose repeated deliveries are already dropped.
    """
    docs = files.select("file_id", "uri", "modified_at", "content")
    if deduplicate:
        docs = src.distinct_files(docs)
    docs = docs.select("file_id", "uri", "modified_at", F.coalesce("content", F.lit("")).alias("text"))
    return preprocess(docs, stops, keep=["file_id", "uri", "modified_at"]).select(
        "file_id", "uri", "modified_at", "filtered"
    )


def assign_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every new file to a topic and subtopic of the reloaded tree."""
    model = saved_tree(spark, folder)
    incoming = src.spread(src.read_table(spark, folder, "incoming_files"))
    out = model.assign(incoming_tokens(incoming, stop_words(spark, folder)), "file_id", keep=["uri"])
    return out.select("file_id", "uri", "cluster_id", "subcluster_id")


def topic_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each level-1 topic among the files modified in each month.

    One tree, fitted on the archived files, serves both: incoming files are placed
    among its topics and change nothing in it.
    """
    archived = file_scored(spark, folder)
    model = file_tree(spark, folder)
    incoming = src.spread(src.read_table(spark, folder, "incoming_files"))
    new = model.assign_level1(incoming_tokens(incoming, stop_words(spark, folder)), "file_id", keep=["modified_at"])
    both = archived.select("file_id", "modified_at", "cluster_id").unionByName(
        new.select("file_id", "modified_at", "cluster_id")
    )
    dated = src.distinct_files(both.where(F.col("modified_at").isNotNull())).select(
        F.trunc(F.to_date("modified_at"), "month").alias("month"), "cluster_id"
    )
    counts = dated.groupBy("month", "cluster_id").agg(F.count(F.lit(1)).alias("n_files"))
    total = F.sum("n_files").over(Window.partitionBy("month"))
    return counts.select("month", F.col("cluster_id").cast("int"), "n_files", (F.col("n_files") / total).alias("share"))


def incoming_topic_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each level-1 topic among the files first delivered in each week,
    next to that topic's share of the archive.

    Both sides come from one fit: the archive's visible documents keep their
    folder-tree clusters, and new files are placed with the same tree saved and
    read back, so a cluster id means the same topic on both sides.  A file
    delivered more than once counts in the week of its first delivery.
    ``(week, cluster_id, n_files, share, archive_share, shift)`` with
    ``shift = share - archive_share``; weeks start on Monday, and a file
    without a delivery time falls in the null week.
    """
    model = saved_tree(spark, folder)
    incoming = src.spread(src.read_table(spark, folder, "incoming_files"))
    docs = incoming.select("file_id", "ingested_at", F.coalesce("content", F.lit("")).alias("text"))
    # Cleaned on the scan's partitions; the shuffle that drops repeated
    # deliveries then carries tokens, not raw text.
    tokens = preprocess(docs, stop_words(spark, folder), keep=["file_id", "ingested_at"])
    files = tokens.groupBy("file_id").agg(
        F.min("ingested_at").alias("first_delivery"), F.any_value("filtered").alias("filtered")
    )
    placed = model.assign_level1(files, "file_id", keep=["first_delivery"])
    weekly = placed.groupBy(F.date_trunc("week", "first_delivery").cast("date").alias("week"), "cluster_id").agg(
        F.count(F.lit(1)).alias("n_files")
    )
    share = F.col("n_files") / F.sum("n_files").over(Window.partitionBy("week"))
    archive = folder_scored(spark, folder).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n_docs"))
    archive = archive.select(
        "cluster_id", (F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy())).alias("archive_share")
    )
    out = weekly.select("week", "cluster_id", "n_files", share.alias("share")).join(archive, "cluster_id", "left")
    archive_share = F.coalesce("archive_share", F.lit(0.0))
    return out.select(
        "week", F.col("cluster_id").cast("int"), "n_files", "share",
        archive_share.alias("archive_share"), (F.col("share") - archive_share).alias("shift"),
    )


# -- reports over the whole tree ---------------------------------------------------


def archive_topic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each archive's visible documents in every level-1 topic.

    ``(archive_id, cluster_id, n_docs, share)``; null archive_id is its own
    group, and the shares of an archive sum to 1.
    """
    counts = folder_scored(spark, folder).groupBy("archive_id", "cluster_id").agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    total = F.sum("n_docs").over(Window.partitionBy("archive_id"))
    return counts.select(
        "archive_id", F.col("cluster_id").cast("int"), "n_docs", (F.col("n_docs") / total).alias("share")
    )


def topic_exemplars(spark: SparkSession, folder: str) -> DataFrame:
    """The five documents nearest the centre of each subtopic, to read when naming it.

    ``(cluster_id, subcluster_id, rank, uri, distance)`` with the Euclidean distance
    in the features refitted inside the cluster; ties go by uri.
    """
    docs = folder_scored(spark, folder).select(
        "cluster_id", "subcluster_id", "uri", F.sqrt("sub_distance").alias("distance")
    )
    nearest = Window.partitionBy("cluster_id", "subcluster_id").orderBy("distance", "uri")
    ranked = docs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= EXEMPLARS)
    return ranked.select("cluster_id", "subcluster_id", "rank", "uri", "distance")


def leaf_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """One row per leaf of the folder tree: size, five-word label and the ten
    heaviest terms of its centroid in the parent's refitted vocabulary.

    ``(cluster_id, subcluster_id, n_docs, label, keywords)``.
    """
    model = folder_tree(spark, folder)
    centroids = model.centroids(spark, 2).select(
        F.col("node").alias("cluster_id"), F.col("cluster").alias("subcluster_id"), "term", "weight"
    )
    top = _keywords(centroids, ["cluster_id", "subcluster_id"])
    words = top.groupBy("cluster_id", "subcluster_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda e: e["term"]).alias("keywords")
    )
    leaves = cluster_hierarchy(spark, folder)
    out = leaves.join(words, ["cluster_id", "subcluster_id"], "left")
    return out.select(
        "cluster_id", "subcluster_id", "n_docs", "label",
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
    )
