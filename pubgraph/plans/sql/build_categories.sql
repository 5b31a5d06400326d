SELECT code, name FROM categories
