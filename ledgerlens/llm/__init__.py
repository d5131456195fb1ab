"""Preparation of text corpora and embeddings for language-model training.

Operators take DataFrames and return DataFrames; ``queries`` applies them to
the tables of a folder.  Nothing else in ``ledgerlens`` imports this package.

* ``quality``    -- compression classifier of document quality
* ``lines``      -- removal of repeated runs of lines by winnowing
* ``ngram_join`` -- similarity join on word 5-grams by vertical partitioning
* ``mixing``     -- weighted sampling of sources to target shares
* ``packing``    -- packing of token ids into fixed windows
* ``neighbours`` -- nearest neighbours through random-projection trees
* ``near_dup``   -- near-duplicate embeddings through rotated binary codes
* ``wordpiece``  -- greedy word-piece counts through a failure-link automaton
* ``html_text``  -- main text of web pages by composite text density
* ``lexical``    -- ranked search for words, term and document at a time
* ``credentials`` -- secrets, judged by how many owners have them
* ``spelling``   -- spelling variants through pairs of trie nodes
* ``licenses``   -- recognition of known licence texts by canonical digest
"""
