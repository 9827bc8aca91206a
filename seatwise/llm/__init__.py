"""Operations for preparing language-model training data from large document tables.

Each module holds one operation as a function of DataFrames; ``queries`` applies
them to the tables of a folder. Nothing else in the library depends on this package.
"""
