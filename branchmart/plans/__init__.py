"""Published views and checks of the offices' column listings."""
