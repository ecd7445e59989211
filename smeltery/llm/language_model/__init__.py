"""A smoothed n-gram language model stored in Elias-Fano tries, trained on and applied to a whole corpus.

``model`` contains the two Spark jobs, ``vocabulary`` maps words to integer ids, and ``trie`` and
``elias_fano`` define the storage format of a model shard.
"""
