"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents or conversations:

* ``secrets``      -- credentials in source and configuration text
* ``chat``         -- reply trees formatted as training conversations
* ``quality``      -- document quality from weakly supervised rules
* ``langid``       -- language of a document, with spans of mixed text
* ``pitman_yor``   -- hierarchical Pitman-Yor language model scores
* ``contamination``-- benchmark passages found through a positional index
* ``near_duplicates`` -- circulant MinHash with exact verification
* ``licences``     -- licence notices recognised sentence by sentence
* ``token_files``  -- token ids stored as ORC
* ``bpe_trie``     -- byte-pair encoding through a trie of words, and decoding
* ``collocations`` -- phrases whose words occur together more often than apart
* ``prefix_trie``  -- what conversations share from their start on
* ``word_ids``     -- token ids of texts through their distinct words
* ``mixing``       -- sources mixed to target weights

``jobs`` has one entry point per operator taking ``(spark, data_dir)``.
"""
