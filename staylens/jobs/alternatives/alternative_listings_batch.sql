SELECT * FROM request_answers
