"""Operators that turn a raw text corpus into training data.

Each module holds one operator as functions of DataFrames; ``queries`` applies
them to the tables of a folder.  Nothing else in the library imports this
package.
"""
