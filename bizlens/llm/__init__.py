"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and the job that runs
it over a folder of tables: language-model scoring, benchmark decontamination,
near-duplicate detection, sharding, quality classification, personal-data
surrogates, URL rules, document fingerprints, sequence packing, token counts,
fill-in-the-middle texts and collocations.
"""
