"""Given names by gender and script: the default table by which person names are found.

Names that are mostly places, months or other words (Austin, April, Will) are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES = {
    "female_latin": """Abigail Ada Adela Adele Adriana Agata Agnes Aisha Alejandra Alessandra Alessia Alexandra Alice Alicia Alina Alison Allison
        Alma Amanda Amelia Amina Amy Ana Anastasia Andrea Angela Angelica Angelina Anita Anja Anna Anne Annette Annie Antonia Ariana Astrid Audrey
        Aurora Barbara Beatrice Beatriz Becky Bernadette Beth Betty Beverly Bianca Birgit Bonnie Brenda Bridget Brigitte Brittany Camila Camille
        Carla Carmen Carol Caroline Carolyn Carrie Catherine Cecilia Celia Celine Charlotte Chiara Chloe Christina Christine Cindy Claire Clara
        Claudia Colleen Connie Cristina Cynthia Daniela Danielle Daphne Deborah Debra Delia Denise Diana Diane Dolores Donna Dora Doris Dorothy
        Edith Eileen Elaine Eleanor Elena Elisa Elisabeth Elise Elizabeth Ella Ellen Elsa Emilia Emily Emma Erica Erika Esther Ethel Eva Evelyn
        Fatima Fernanda Fiona Frances Francesca Franziska Frida Gabriela Gabriella Gabrielle Gail Genevieve Geraldine Gertrude Gina Giulia Gloria
        Greta Gretchen Guadalupe Gwendolyn Hannah Harriet Heather Heidi Heike Helen Helena Helga Henrietta Hilda Ida Ilse Ines Ingrid Irene Irina
        Irma Isabel Isabella Isabelle Ivana Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanette Jeanne Jenna Jennifer Jenny Jessica Jill Joan
        Joanna Joanne Jocelyn Johanna Josephine Joyce Juana Juanita Judith Judy Julia Juliana Julie Juliette Justine Karen Karin Karla Kate
        Katarina Katherine Kathleen Kathryn Kathy Katie Katrin Kayla Kelly Kimberly Kirsten Kristen Kristin Kristina Lara Laura Lauren Leah Leila
        Lena Leticia Lidia Lillian Lina Linda Lisa Liza Lois Lola Lorena Loretta Lori Lorraine Louise Lucia Luciana Lucille Lucy Luisa Lydia Lynn
        Madeleine Madison Magdalena Maja Manuela Marcela Marcia Margaret Margarita Margot Maria Mariana Marianne Marie Marina Marion Marisol
        Marjorie Marlene Marta Martha Martina Mary Matilda Maureen Maya Megan Melanie Melinda Melissa Mercedes Meredith Mia Michelle Mildred Mina
        Miranda Miriam Molly Monica Monika Monique Nadia Nancy Naomi Natalia Natalie Natasha Nicole Nina Nora Norma Olga Olivia Pamela Patricia
        Paula Pauline Peggy Petra Phyllis Pilar Priscilla Priya Rachel Ramona Raquel Rebecca Regina Renata Renee Rita Roberta Rocio Rosa Rosalie
        Rosemary Roxanne Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Selma Sharon Sheila Shirley Silvia Simone Sofia Sonia Sophia Sophie
        Stefanie Stella Stephanie Susan Susanna Susanne Suzanne Svetlana Sylvia Tamara Tania Tanya Tara Tatiana Teresa Theresa Tina Tracy Ursula
        Ute Valentina Valeria Valerie Vanessa Vera Veronica Vicky Victoria Virginie Vivian Wanda Wendy Wilma Ximena Yolanda Yuki Yvette Yvonne Zoe
        María Sofía Lucía Inés Mónica Verónica Zoë Chloé Hélène Amélie Françoise Bárbara Júlia Małgorzata Agnieszka Katarzyna Ewa Zuzanna""",
    "male_latin": """Aaron Abdul Abraham Achim Adam Adrian Ahmed Alan Albert Alberto Alejandro Alessandro Alex Alexander Alexandre Alfred Alfredo
        Ali Allan Allen Alvin Anders Andre Andreas Andres Andrew Andrzej Andy Angelo Anthony Antoine Anton Antonio Armando Arnold Arthur Arturo
        Axel Barry Bartosz Benjamin Bernard Bernd Bill Bjorn Bob Bobby Boris Brad Bradley Brandon Brendan Brent Brett Brian Bruce Bruno Bryan Byron
        Calvin Cameron Carl Carlos Cedric Cesar Charles Charlie Chris Christian Christoph Christopher Clarence Claude Claudio Claus Clifford Colin
        Connor Corey Craig Curtis Cyril Damian Dan Daniel Danny Darren Dave David Dean Dennis Derek Detlef Diego Dieter Dimitri Dirk Dmitry
        Dominic Donald Douglas Duncan Dustin Dwayne Dylan Earl Eddie Edgar Edmund Eduardo Edward Edwin Elias Elijah Emil Emilio Emmanuel Enrico
        Enrique Eric Erich Erik Ernest Ernesto Ethan Eugene Evan Fabian Fabio Felipe Felix Ferdinand Fernando Florian Francesco Francis Francisco
        Franco Frank Franz Fred Frederick Friedrich Gabriel Gareth Gary Gavin Geoffrey George Georg Gerald Gerard Gerardo Gerhard Gilbert Giovanni
        Giuseppe Glenn Gordon Graham Greg Gregory Guido Guillermo Gunther Gustav Guy Hans Harald Harold Harry Harvey Hassan Hector Heinrich Heinz
        Helmut Henri Henrik Henry Herbert Herman Horst Howard Hugh Hugo Ian Ibrahim Ignacio Igor Isaac Ivan Jack Jacob Jacques Jaime Jake Jakob
        James Jamie Jan Jason Javier Jay Jeff Jeffrey Jens Jeremy Jerome Jerry Jesse Jesus Jim Jimmy Joachim Joao Joaquin Joe Joel Johan Johann
        Johannes John Johnny Jon Jonas Jonathan Jorge Jose Josef Joseph Joshua Juan Jules Julian Julien Julio Jurgen Justin Kai Karl Karsten Keith
        Ken Kenneth Kenji Kevin Klaus Konrad Krzysztof Kurt Kyle Lars Larry Laurent Lawrence Lee Leo Leon Leonard Leonardo Leroy Leslie Liam Lloyd
        Logan Lorenzo Louis Luca Lucas Luis Lukas Luke Maciej Malcolm Manfred Manuel Marc Marcel Marco Marcos Marcus Marek Mario Mark Markus Martin
        Marvin Mateo Mathias Matt Matteo Matthew Matthias Maurice Mauricio Max Maximilian Melvin Michael Michel Miguel Mike Milan Mohamed Mohammad
        Mohammed Moritz Morris Muhammad Nathan Nathaniel Neil Nicholas Nick Nicolas Nigel Nikolai Nils Noah Norbert Norman Oleg Oliver Olivier
        Omar Oscar Oskar Otto Owen Pablo Pascal Patrick Paul Paulo Pavel Pedro Per Peter Phil Philip Philipp Philippe Phillip Pierre Piotr Rafael
        Rainer Raj Ralph Ramon Randall Randy Raphael Raul Ray Raymond Reinhard Rene Ricardo Richard Rick Robert Roberto Robin Rodney Rodrigo Roger
        Roland Rolf Roman Ronald Ross Roy Ruben Rudolf Rupert Russell Ryan Salvador Sam Samuel Scott Sean Sebastian Serge Sergei Sergio Seth Shane
        Shaun Shawn Simon Stanley Stefan Stefano Stephan Stephen Steve Steven Stewart Stuart Sven Ted Terrence Terry Theodore Thierry Thomas Tim
        Timothy Tobias Todd Tom Tomas Tomasz Tommy Tony Travis Trevor Tyler Udo Ulrich Umberto Uwe Vernon Victor Vincent Vincenzo Vladimir Walter
        Warren Wayne Werner Wesley Wilhelm William Willie Wolfgang Xavier Yusuf Yves Zachary José Jesús Andrés Joaquín Ramón Raúl Rubén Sebastián
        Tomás Óscar Álvaro Iñaki Martín Nicolás René François André Jérôme Gérard Frédéric Jürgen Günther Jörg Björn João Łukasz Michał Paweł""",
    "female_cyrillic": """Александра Алина Алла Анастасия Ангелина Анна Антонина Антония Биляна Борислава Валентина Валерия Ваня Вера Вероника Весела
        Виктория Виолета Галина Гергана Дарья Даниела Десислава Диана Донка Евгения Екатерина Елена Елисавета Елица Жана Зинаида Зоя Ивана Иванка Ива
        Ивелина Илиана Инна Ирина Йорданка Калина Кристина Ксения Лариса Лидия Лиляна Любовь Людмила Маргарита Мария Марина Мая Милена Мила Надежда
        Надя Наталия Наталья Невена Нина Оксана Ольга Петя Полина Радка Радостина Раиса Ралица Росица Светлана Силвия Симона Снежана София Софья Стефка
        Таисия Тамара Татьяна Татяна Теодора Цветелина Цветана Юлия Яна""",
    "male_cyrillic": """Александр Александър Алексей Анатолий Ангел Андрей Антон Артём Артем Асен Атанас Богдан Божидар Борис Борислав Вадим Валентин
        Валерий Васил Василий Виктор Виталий Владимир Владислав Вячеслав Галин Геннадий Георги Георгий Григорий Даниел Даниил Денис Димитър Дмитрий
        Добромир Евгений Егор Емил Живко Иван Ивайло Игорь Илия Илья Йордан Калоян Кирилл Кирил Константин Красимир Леонид Любомир Максим Марин Мартин
        Методи Милен Михаил Момчил Никита Николай Никола Огнян Олег Павел Пётр Петър Пламен Радослав Роман Росен Румен Сергей Симеон Станислав Стефан
        Стоян Тимофей Тихомир Тодор Фёдор Филип Христо Цветан Юрий Явор Ярослав""",
}


def given_names(spark: SparkSession) -> DataFrame:
    """(name, kind) of the names above; kind is gender and script, as in ``female_latin``."""
    groups = F.array(*[F.struct(F.lit(kind).alias("kind"), F.array(*map(F.lit, names.split())).alias("names")) for kind, names in NAMES.items()])
    return spark.range(1).select(F.explode(groups).alias("g")).select(F.explode("g.names").alias("name"), F.col("g.kind").alias("kind"))
