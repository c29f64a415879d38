"""A Spark product-catalogue warehouse that turns stored retailer pages into a reporting mart."""

__version__ = "0.1.0"
