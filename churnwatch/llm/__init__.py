"""Operations on text corpora for preparing training data.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables. Nothing outside this subpackage imports it.
"""
