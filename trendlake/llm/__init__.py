"""Preparation of language-model training data.

Each module holds one operator on a table of documents or web pages:

- :mod:`quality_rules`: line-first cleaning and document rules
- :mod:`main_content`: the article of a web page, by minimum cut
- :mod:`quality_model`: a trained document quality score
- :mod:`packing`: documents cut and packed into fixed-length token sequences
- :mod:`web_archive`: WARC files with revisits, segments and chunked bodies
- :mod:`language`: language identification by a string kernel
- :mod:`fingerprints`: mergeable sketches for containment and likeness
- :mod:`near_duplicates`: MinHash links, exact confirmation and groups
- :mod:`exact_copies`: texts that are equal but for white space, in Patricia tries
- :mod:`vector_codes`: short codes for vectors, trained over cover trees
- :mod:`phrases`: collocations of each language, by Toivonen's method
- :mod:`mixing`: repeats or thins documents until sources meet target shares

:mod:`queries` applies them to the tables of a table root.
"""
