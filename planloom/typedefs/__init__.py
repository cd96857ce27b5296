"""The type catalog: the library's built-in types and the type documents submitted by teams."""
