"""Pool definitions from goals, plans, requests and questions."""
