"""Preparation of text corpora for language-model training.

Each module holds one operator as a function of DataFrames with column names
as arguments, and a job of ``(spark, folder)`` that applies it to a whole
table of the folder:

* ``language_id``    -- Kneser-Ney character models choose each text's language
* ``exact_dedup``    -- equal texts through counting quotient filters
* ``simhash_dedup``  -- near copies by SimHash and a binary-trie self-join
* ``repeated_text``  -- word passages that occur more than once
* ``embedding_dedup``-- near-equal vectors by cross-polytope hashing
* ``mixing``         -- sources mixed to target weights by a slot schedule
* ``packing``        -- documents packed into fixed-length token sequences
* ``window_packing`` -- documents packed into full windows by minimum bin slack
* ``token_counts``   -- exact token counts of whole texts
* ``token_alignment``-- how the tokens of two tokenizers match
* ``hard_negatives`` -- hard negatives of anchor vectors by exact inner products
* ``quality``        -- text quality shrunk towards its site's record
* ``toxicity``       -- a chain of linear models for unwanted categories

Intermediate tables are written below the session's ``spark.checkpoint.dir``.
"""
